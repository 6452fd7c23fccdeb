-- Each run's deliveries by how they differ from the sale's previous version.
SELECT _snapshot_date, count(*) AS n_versions, count(*) FILTER (change = 'new') AS n_new,
    count(*) FILTER (change = 'corrected') AS n_corrected, count(*) FILTER (change = 'reappraised') AS n_reappraised,
    count(*) FILTER (change = 'replayed') AS n_replayed, avg(lag_days) FILTER (change = 'new') AS mean_lag_days,
    max(lag_days::INT) FILTER (change = 'new') AS max_lag_days
FROM (
    SELECT _snapshot_date, _snapshot_date - (sold_at AT TIME ZONE 'UTC')::DATE AS lag_days,
        CASE
            WHEN row_number() OVER history = 1 THEN 'new'
            WHEN price != lag(price) OVER history OR sold_at != lag(sold_at) OVER history THEN 'corrected'
            WHEN ref_base_price != lag(ref_base_price) OVER history
                OR ref_predicted_price != lag(ref_predicted_price) OVER history THEN 'reappraised'
            ELSE 'replayed'
        END AS change
    FROM (
        SELECT *
        FROM sale_versions
        QUALIFY row_number() OVER (
            PARTITION BY market_hash_name, paint_index, id, _ingested_at
            ORDER BY (_snapshot_date, price, ref_base_price, ref_predicted_price, sold_at) DESC
        ) = 1
    )
    WINDOW history AS (PARTITION BY market_hash_name, paint_index, id ORDER BY _ingested_at)
)
GROUP BY ALL
