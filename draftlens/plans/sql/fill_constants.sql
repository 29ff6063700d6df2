-- Constant fills of split and void grubs.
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
SELECT gameid, side, coalesce(split, 'None') AS split, coalesce(void_grubs, 0.0) AS void_grubs,
       coalesce(opp_void_grubs, 0.0) AS opp_void_grubs
FROM major
