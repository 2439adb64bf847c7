SELECT * EXCLUDE (dataset) FROM ${boxes} WHERE dataset = 'train'
