-- Each pattern with at least three sales against its whole finish.
-- uses: usable_sales
SELECT def_index, paint_index, paint_seed, count(*) AS n, n_finish, exp(median(target_c)) AS multiplier,
    finish_multiplier, multiplier / finish_multiplier AS premium
FROM usable_sales
JOIN (
    SELECT def_index, paint_index, count(*) AS n_finish, exp(median(target_c)) AS finish_multiplier
    FROM usable_sales
    GROUP BY ALL
) USING (def_index, paint_index)
GROUP BY def_index, paint_index, paint_seed, n_finish, finish_multiplier
HAVING count(*) >= 3
