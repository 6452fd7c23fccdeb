-- The sales that the outlier cut removes.
-- uses: priced_sales
SELECT count(*) AS n_priced, count(*) FILTER (ratio_b > 10) AS n_apex_b, count(*) FILTER (ratio_c > 10) AS n_apex_c,
    count(*) FILTER (ratio_b > 10 OR ratio_c > 10) AS n_removed, n_priced - n_removed AS n_kept
FROM priced_sales
