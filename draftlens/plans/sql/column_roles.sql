-- Minute marker and draft role of each export column.
WITH cols AS (SELECT column_name FROM (DESCRIBE SELECT * FROM match_rows))
SELECT column_name, (CASE WHEN contains(column_name, 'at10') THEN 10 WHEN contains(column_name, 'at15') THEN 15
                WHEN contains(column_name, 'at20') THEN 20 WHEN contains(column_name, 'at25') THEN 25 END)::INTEGER AS minute,
       starts_with(column_name, 'ban') OR starts_with(column_name, 'pick') AS is_draft
FROM cols
