-- Minute statistics after the time-based zero fill, in long form.
WITH team_games AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY gameid, participantid ORDER BY ingested_at DESC) AS _rn
        FROM match_rows WHERE position = 'team'
    ) WHERE _rn = 1
),
major AS (
    SELECT * FROM team_games
    WHERE league IN ('LCK', 'LPL', 'LEC', 'LCS', 'VCS', 'PCS', 'LLA', 'CBLOL', 'WLDs', 'EWC', 'MSI')
),
mins AS (
    SELECT gameid, side, gamelength, datacompleteness, COLUMNS('at10|at15|at20|at25')::DOUBLE FROM major
),
mlong AS (
    FROM mins UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('at10|at15|at20|at25')))
),
mfilled AS (
    SELECT gameid, side, column_name,
           CASE WHEN value IS NULL AND gamelength < (CASE WHEN contains(column_name, 'at10') THEN 10 WHEN contains(column_name, 'at15') THEN 15
                WHEN contains(column_name, 'at20') THEN 20 WHEN contains(column_name, 'at25') THEN 25 END) * 60 AND datacompleteness = 'complete'
                THEN 0.0 ELSE value END AS value
    FROM mlong
)
SELECT gameid, side, column_name, value FROM mfilled
