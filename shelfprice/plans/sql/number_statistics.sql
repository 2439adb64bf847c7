SELECT * EXCLUDE (dataset) FROM ${mentioned_numbers} WHERE dataset = 'train'
