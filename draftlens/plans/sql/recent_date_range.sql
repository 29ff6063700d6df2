-- Date span and count of each team's recent games.
WITH team_games AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY gameid, participantid ORDER BY ingested_at DESC) AS _rn
        FROM match_rows WHERE position = 'team'
    ) WHERE _rn = 1
),
hist AS (SELECT * FROM team_games WHERE league = 'LCK'),
recent AS (
    SELECT *, row_number() OVER (PARTITION BY teamname ORDER BY date DESC NULLS LAST, gameid DESC) AS rank
    FROM hist QUALIFY rank <= 10
)
SELECT teamname, substr(max(date), 1, 10) AS newest_match, substr(min(date), 1, 10) AS oldest_match,
       count(*)::BIGINT AS matches_used, count(*) < 10 AS short_history
FROM recent GROUP BY teamname
