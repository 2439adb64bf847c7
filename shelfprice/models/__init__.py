"""Feature blocks, learners, cross-validation, stacking and model persistence."""
