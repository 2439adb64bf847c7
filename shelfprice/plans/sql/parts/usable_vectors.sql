SELECT sample_id, embedding::DOUBLE[] AS embedding
FROM text_embeddings
WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
