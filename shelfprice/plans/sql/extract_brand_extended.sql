SELECT * EXCLUDE (dataset) FROM ${extended_brands} WHERE dataset = 'train'
