-- Best grid-search candidate per model.
WITH s AS (
    SELECT model, candidate, arg_min(params, fold) AS params,
           CASE WHEN count(*) FILTER (WHERE accuracy IS NULL) > 0 THEN NULL ELSE avg(accuracy) END AS mean_accuracy,
           CASE WHEN count(*) FILTER (WHERE accuracy IS NULL) > 0 THEN NULL ELSE stddev_pop(accuracy) END AS std_accuracy
    FROM search_scores GROUP BY model, candidate
)
SELECT model, candidate, params, mean_accuracy, std_accuracy FROM s WHERE mean_accuracy IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model ORDER BY mean_accuracy DESC, candidate) = 1
