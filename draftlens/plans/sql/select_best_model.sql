-- Tuned model with the highest test accuracy.
WITH a AS (SELECT model, avg(CASE WHEN (CASE WHEN p_win > 0.5 THEN 1 ELSE 0 END) = result THEN 1.0 ELSE 0.0 END) AS accuracy FROM model_scores WHERE subset = 'test' AND stage = 'tuned' GROUP BY model)
SELECT model, accuracy FROM a
ORDER BY accuracy DESC, CASE model WHEN 'boosted_trees' THEN 0 WHEN 'mlp' THEN 1 WHEN 'random_forest' THEN 2 ELSE 3 END, model
LIMIT 1
