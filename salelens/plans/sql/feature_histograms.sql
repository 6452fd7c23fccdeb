-- The histograms of the numeric features.
-- uses: histogram
SELECT * RENAME (series AS feature) FROM "histogram" WHERE series NOT IN ('ratio_b', 'ratio_c', 'target_b', 'target_c')
