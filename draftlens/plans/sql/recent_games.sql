-- Ten most recent history games per team.
WITH team_games AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY gameid, participantid ORDER BY ingested_at DESC) AS _rn
        FROM match_rows WHERE position = 'team'
    ) WHERE _rn = 1
),
hist AS (SELECT * FROM team_games WHERE league = 'LCK'),
r AS (
    SELECT teamname, gameid, side,
           (row_number() OVER (PARTITION BY teamname ORDER BY date DESC NULLS LAST, gameid DESC))::INTEGER AS rank
    FROM hist
)
SELECT * FROM r WHERE rank <= 10
