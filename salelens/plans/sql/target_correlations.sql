-- The numeric features, ranked by the strength of their correlation with each target.
-- uses: correlation_matrix
SELECT feature_y AS target, feature_x AS feature, n, r,
    (row_number() OVER (PARTITION BY feature_y ORDER BY round(abs(r), 12) DESC NULLS LAST, feature_x))::INT AS rank
FROM correlation_matrix
WHERE feature_y LIKE 'target%' AND feature_x NOT LIKE 'target%'
