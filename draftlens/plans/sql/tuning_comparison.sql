-- Test accuracy before and after tuning.
WITH a AS (SELECT model, stage, avg(CASE WHEN (CASE WHEN p_win > 0.5 THEN 1 ELSE 0 END) = result THEN 1.0 ELSE 0.0 END) AS acc FROM model_scores WHERE subset = 'test' GROUP BY model, stage)
SELECT model, max(CASE WHEN stage = 'baseline' THEN acc END) AS baseline_accuracy,
       max(CASE WHEN stage = 'tuned' THEN acc END) AS tuned_accuracy,
       max(CASE WHEN stage = 'tuned' THEN acc END) - max(CASE WHEN stage = 'baseline' THEN acc END) AS gain
FROM a GROUP BY model
