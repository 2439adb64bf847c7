SELECT * EXCLUDE (dataset) FROM ${section_sizes} WHERE dataset = 'train'
