-- The appraisal's error per weapon type and week, and over the last four weeks.
-- uses: usable_sales
SELECT weeks.*, (
        SELECT sqrt(avg(target_c ** 2))
        FROM usable_sales
        WHERE def_index = weeks.def_index AND sold_date BETWEEN week_start - 21 AND week_start + 6
    ) AS rmse_4w
FROM (
    SELECT def_index, date_trunc('week', sold_date)::DATE AS week_start, count(*) AS n,
        exp(avg(target_c)) AS multiplier, sqrt(avg(target_c ** 2)) AS rmse_log,
        median(abs(exp(target_c) - 1) / exp(target_c)) AS mdape
    FROM usable_sales
    GROUP BY ALL
) AS weeks
