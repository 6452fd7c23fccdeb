-- Equal-width bins of every numeric column: 100 for a feature, 200 for a ratio or target.
-- uses: numeric_values
WITH ranges AS (
    SELECT name, IF(is_feature, 100, 200) AS bins, IF(min(value) = max(value), 0.5, 0) AS margin,
        min(value) - margin AS low, max(value) + margin AS high
    FROM numeric_values
    GROUP BY name, is_feature
), counts AS (
    SELECT name, least(floor((value - low) / (high - low) * bins), bins - 1) AS bin, count(*) AS n
    FROM numeric_values JOIN ranges USING (name)
    GROUP BY ALL
)
SELECT name AS series, bin::INT AS bin, low + bin * (high - low) / bins AS bin_low,
    low + (bin + 1) * (high - low) / bins AS bin_high, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges)
LEFT JOIN counts USING (name, bin)
