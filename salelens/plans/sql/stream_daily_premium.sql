-- Volume and premium per day and wear bucket.
-- uses: usable_sales
SELECT sold_date, wear_name, count(*) AS n, sum(price)::BIGINT AS price_sum,
    exp(avg(target_b)) AS multiplier_b, exp(avg(target_c)) AS multiplier_c
FROM usable_sales
GROUP BY ALL
