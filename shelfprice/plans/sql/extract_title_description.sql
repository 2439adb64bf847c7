SELECT * EXCLUDE (dataset) FROM ${titles} WHERE dataset = 'train'
