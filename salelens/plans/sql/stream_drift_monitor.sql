-- Each kind of schema drift per run, with its share of the run's records.
-- uses: drift_findings
SELECT run_date, path, code, count(*) AS n_records, count(DISTINCT response_id) AS n_responses,
    min(fetched_at) AS first_fetched_at, count(*) / min(all_records) AS share
FROM drift_findings JOIN (SELECT run_date, count(*) AS all_records FROM feed_records GROUP BY ALL) USING (run_date)
GROUP BY run_date, path, code
