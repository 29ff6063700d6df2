-- Distinct export rows with their number of copies.
WITH d AS (SELECT gameid, participantid, ingested_at, any_value(league) AS league, any_value(side) AS side, any_value(position) AS position, count(*)::BIGINT AS copies FROM match_rows GROUP BY gameid, participantid, ingested_at)
SELECT * FROM d
