SELECT * EXCLUDE (dataset) FROM ${pack_quantities} WHERE dataset = 'train'
