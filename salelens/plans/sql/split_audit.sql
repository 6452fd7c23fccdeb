-- Size and time range of both sides.
-- uses: split_sales
SELECT count(*) FILTER (side = 'train') AS n_train, count(*) FILTER (side = 'test') AS n_test,
    min(sold_at) FILTER (side = 'train') AS train_first, max(sold_at) FILTER (side = 'train') AS train_last,
    min(sold_at) FILTER (side = 'test') AS test_first, max(sold_at) FILTER (side = 'test') AS test_last,
    n_test / nullif(count(*), 0) AS test_share, coalesce(test_first <= train_last, false) AS leak
FROM split_sales
