SELECT * EXCLUDE (dataset) FROM ${measured_amounts} WHERE dataset = 'train'
