-- The saved models' terms that can contribute, one per row.
SELECT model_id, term.feature, term.mean, term.std, term.weight
FROM (SELECT model_id, unnest(terms) AS term FROM saved_models)
WHERE term.std != 0
