-- The records under each slug.
-- uses: feed_records
SELECT lower(replace(asked_name, ' ', '_')) AS slug, count(DISTINCT asked_name) AS n_names,
    count(DISTINCT response_id) AS n_responses, count(*) AS n_records
FROM feed_records
GROUP BY ALL
