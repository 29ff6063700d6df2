-- Wins and losses per team among major-league team games.
WITH team_games AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY gameid, participantid ORDER BY ingested_at DESC) AS _rn
        FROM match_rows WHERE position = 'team'
    ) WHERE _rn = 1
),
major AS (
    SELECT * FROM team_games
    WHERE league IN ('LCK', 'LPL', 'LEC', 'LCS', 'VCS', 'PCS', 'LLA', 'CBLOL', 'WLDs', 'EWC', 'MSI')
)
SELECT teamname, count(*) FILTER (WHERE result = 0)::BIGINT AS losses, count(*) FILTER (WHERE result = 1)::BIGINT AS wins
FROM major GROUP BY teamname
