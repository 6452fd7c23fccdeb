-- The histograms of both ratios, raw and logged.
-- uses: histogram
SELECT * FROM "histogram" WHERE series IN ('ratio_b', 'ratio_c', 'target_b', 'target_c')
