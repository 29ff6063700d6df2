-- Major-league team games lacking a ban or pick.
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
SELECT gameid, datacompleteness, league, date, teamname, side, result, ban1, ban2, ban3, ban4, ban5, pick1, pick2, pick3, pick4, pick5
FROM major WHERE ban1 IS NULL OR ban2 IS NULL OR ban3 IS NULL OR ban4 IS NULL OR ban5 IS NULL OR pick1 IS NULL OR pick2 IS NULL OR pick3 IS NULL OR pick4 IS NULL OR pick5 IS NULL
