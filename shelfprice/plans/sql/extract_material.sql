SELECT * EXCLUDE (dataset) FROM ${materials} WHERE dataset = 'train'
