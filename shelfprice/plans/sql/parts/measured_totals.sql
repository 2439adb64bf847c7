SELECT
    *,
    29.5735 * volume_fl_oz + volume_ml + 1000 * volume_l + 3785.41 * volume_gal AS total_volume,
    453.592 * weight_lbs + 28.3495 * weight_oz + 1000 * weight_kg + weight_g AS total_weight,
    greatest(pack_count, item_count, set_count, 1) AS pack_multiplier
FROM (
    SELECT dataset, sample_id, coalesce(COLUMNS(* EXCLUDE (dataset, sample_id)), 0)
    FROM ${measured_amounts}
)
