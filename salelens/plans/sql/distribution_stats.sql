-- Quartiles and population moments of both ratios, and whether their tails call for logarithms.
-- uses: ratios_by_scope
SELECT ratio, scope, count(*) AS n, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
    median(value) AS median, quantile_cont(value, 0.75) AS p75, max(value) AS max_value,
    max(value) / median(value) AS max_to_median, avg(value) AS mean, sqrt(avg(deviation ** 2)) AS std,
    IF(min(value) < max(value), avg(deviation ** 3) / avg(deviation ** 2) ** 1.5, NULL) AS skew,
    IF(min(value) < max(value), avg(deviation ** 4) / avg(deviation ** 2) ** 2 - 3, NULL) AS kurtosis,
    coalesce(max_to_median > 5 OR abs(skew) > 1.5, false) AS use_log
FROM (SELECT *, value - avg(value) OVER (PARTITION BY ratio, scope) AS deviation FROM ratios_by_scope)
GROUP BY ratio, scope
