SELECT * EXCLUDE (dataset) FROM ${brands} WHERE dataset = 'train'
