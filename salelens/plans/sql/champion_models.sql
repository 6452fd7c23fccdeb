-- The newest champion of each target.
SELECT *
FROM saved_models
WHERE stage = 'champion' AND target IN ('target_b', 'target_c')
QUALIFY model_id = max(model_id) OVER (PARTITION BY target)
