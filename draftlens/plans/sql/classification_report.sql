-- Per-class precision, recall, F1 and support with averages.
WITH s AS (SELECT *, CASE WHEN p_win > 0.5 THEN 1 ELSE 0 END AS pred FROM model_scores),
c AS (
    SELECT model, stage, subset, count(*) AS n,
           count(*) FILTER (WHERE result = 0 AND pred = 0) AS tp0, count(*) FILTER (WHERE result = 1 AND pred = 1) AS tp1,
           count(*) FILTER (WHERE pred = 0) AS pred0, count(*) FILTER (WHERE pred = 1) AS pred1,
           count(*) FILTER (WHERE result = 0) AS act0, count(*) FILTER (WHERE result = 1) AS act1
    FROM s GROUP BY model, stage, subset
),
k AS (
    SELECT *,
           CASE WHEN pred0 > 0 THEN tp0 / pred0 ELSE 0.0 END AS p0, CASE WHEN act0 > 0 THEN tp0 / act0 ELSE 0.0 END AS r0,
           CASE WHEN pred1 > 0 THEN tp1 / pred1 ELSE 0.0 END AS p1, CASE WHEN act1 > 0 THEN tp1 / act1 ELSE 0.0 END AS r1
    FROM c
),
f AS (
    SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
              CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1 FROM k
)
SELECT model, stage, subset, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, act0::BIGINT AS support FROM f
UNION ALL SELECT model, stage, subset, '1', p1, r1, f1, act1::BIGINT FROM f
UNION ALL SELECT model, stage, subset, 'accuracy', NULL, NULL, (tp0 + tp1) / n, n::BIGINT FROM f
UNION ALL SELECT model, stage, subset, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT model, stage, subset, 'weighted avg', (p0 * act0 + p1 * act1) / n, (r0 * act0 + r1 * act1) / n,
                 (f0 * act0 + f1 * act1) / n, n::BIGINT FROM f
