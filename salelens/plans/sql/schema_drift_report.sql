-- Each kind of schema drift over the whole feed.
-- uses: drift_findings
SELECT path, code, count(*) AS n_records, count(DISTINCT response_id) AS n_responses,
    min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM drift_findings
GROUP BY ALL
