SELECT * EXCLUDE (dataset) FROM ${weights} WHERE dataset = 'train'
