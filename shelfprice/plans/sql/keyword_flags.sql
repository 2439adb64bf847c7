SELECT * EXCLUDE (dataset) FROM ${wording_flags} WHERE dataset = 'train'
