-- Line-ups of each history team with their records.
WITH team_games AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY gameid, participantid ORDER BY ingested_at DESC) AS _rn
        FROM match_rows WHERE position = 'team'
    ) WHERE _rn = 1
),
hist AS (
    SELECT *, row_number() OVER (PARTITION BY teamname ORDER BY date DESC NULLS LAST, gameid DESC) AS rank
    FROM team_games WHERE league = 'LCK'
),
players AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY gameid, participantid ORDER BY ingested_at DESC) AS _rn
        FROM match_rows WHERE position != 'team'
    ) WHERE _rn = 1
),
lineups AS (
    SELECT gameid, side, list_sort(list(DISTINCT playerid)) AS players
    FROM players GROUP BY gameid, side HAVING count(*) = count(playerid)
),
fielded AS (
    SELECT h.teamname, l.players, h.result, h.rank, h.rank = min(h.rank) OVER (PARTITION BY h.teamname) AS newest
    FROM hist h JOIN lineups l ON l.gameid = h.gameid AND l.side = h.side
)
SELECT teamname, players, count(*) AS games, sum(result)::BIGINT AS wins,
       count(*) FILTER (WHERE rank <= 10) AS recent, bool_or(newest) AS current
FROM fielded GROUP BY teamname, players
