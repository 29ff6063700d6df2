-- Spark type name of each export column and the number of columns of that type.
WITH cols AS (
    SELECT column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE SELECT * FROM match_rows)
)
SELECT column_name, data_type, (count(*) OVER (PARTITION BY data_type))::BIGINT AS type_columns FROM cols
