SELECT * EXCLUDE (dataset) FROM ${character_counts} WHERE dataset = 'train'
