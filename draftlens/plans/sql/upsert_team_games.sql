-- Newest version of every team row, all leagues.
WITH team_games AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY gameid, participantid ORDER BY ingested_at DESC) AS _rn
        FROM match_rows WHERE position = 'team'
    ) WHERE _rn = 1
)
SELECT gameid, participantid, league, teamname, result, kills, deaths, assists, pick1, pick2, pick3, pick4, pick5, ingested_at FROM team_games
