-- Games with more than one version.
WITH g AS (SELECT gameid, arg_max(league, ingested_at) AS league, count(DISTINCT ingested_at)::BIGINT AS versions, min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested FROM match_rows GROUP BY gameid)
SELECT * FROM g WHERE versions > 1
