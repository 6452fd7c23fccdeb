-- Each challenger against its target's champion.
-- uses: model_metrics, champion_models
SELECT challenger.model_id, target, champion.model_id AS champion_id, challenger.n_test,
    challenger.rmse_log AS challenger_rmse, champion.rmse_log AS champion_rmse,
    coalesce(round(challenger_rmse, 12) < round(champion_rmse, 12), true) AS beats_champion,
    beats_champion
        AND row_number() OVER (PARTITION BY target ORDER BY round(challenger_rmse, 12), challenger.model_id DESC) = 1
        AS promoted
FROM model_metrics AS challenger
LEFT JOIN (SELECT * FROM model_metrics SEMI JOIN champion_models USING (model_id)) AS champion USING (target)
WHERE challenger.stage = 'challenger'
