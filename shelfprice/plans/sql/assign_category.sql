SELECT * EXCLUDE (dataset) FROM ${categories} WHERE dataset = 'train'
