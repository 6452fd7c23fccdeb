-- The premium over the appraisal per band of each pattern score.
-- uses: usable_sales
SELECT pattern, (floor(score / 5) * 5)::INT AS band, count(*) AS n, exp(avg(target_c)) AS mean_multiplier,
    exp(median(target_c)) AS median_multiplier
FROM (
    SELECT 'fade' AS pattern, fade_pct::DOUBLE AS score, target_c FROM usable_sales WHERE fade_type != 'none'
    UNION ALL
    SELECT 'blue_gem', blue_gem_playside, target_c FROM usable_sales WHERE blue_gem_playside > 0
)
WHERE score BETWEEN 0 AND 100
GROUP BY ALL
