SELECT * EXCLUDE (dataset) FROM ${stated_amounts} WHERE dataset = 'train'
