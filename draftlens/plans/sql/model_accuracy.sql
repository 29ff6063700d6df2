-- Accuracy per model, stage and subset.
WITH s AS (SELECT *, CASE WHEN p_win > 0.5 THEN 1 ELSE 0 END AS pred FROM model_scores)
SELECT model, stage, subset, count(*)::BIGINT AS rows, avg(CASE WHEN pred = result THEN 1.0 ELSE 0.0 END) AS accuracy
FROM s GROUP BY model, stage, subset
