-- First five history team games by key.
WITH team_games AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY gameid, participantid ORDER BY ingested_at DESC) AS _rn
        FROM match_rows WHERE position = 'team'
    ) WHERE _rn = 1
),
hist AS (SELECT * FROM team_games WHERE league = 'LCK')
SELECT gameid, side, date, teamname, pick1, pick2, pick3, pick4, pick5 FROM hist ORDER BY gameid, side LIMIT 5
