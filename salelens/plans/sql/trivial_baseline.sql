-- The test error of predicting 0 for the premium over the appraisal.
-- uses: split_sales
SELECT count(*) AS n_test, sqrt(avg(target_c ** 2)) AS rmse_log,
    median(abs(exp(target_c) - 1) / exp(target_c)) AS mdape
FROM split_sales
WHERE side = 'test'
