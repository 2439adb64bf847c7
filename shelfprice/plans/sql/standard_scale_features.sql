PIVOT ${assemble_feature_vectors}
ON feature IN ('feature1', 'feature2', 'feature3')
USING max(amount) AS scaled
GROUP BY listing_id
