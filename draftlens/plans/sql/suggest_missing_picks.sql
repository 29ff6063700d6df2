-- Champions that players of a side played but the draft lacks.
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
lacking AS (
    SELECT gameid, side, teamname, [pick1, pick2, pick3, pick4, pick5] AS picks FROM major
    WHERE pick1 IS NULL OR pick2 IS NULL OR pick3 IS NULL OR pick4 IS NULL OR pick5 IS NULL
),
players AS (
    SELECT * FROM (
        SELECT gameid, side, champion, row_number() OVER (PARTITION BY gameid, participantid ORDER BY ingested_at DESC) AS _rn
        FROM match_rows WHERE position != 'team'
    ) WHERE _rn = 1
)
SELECT l.gameid, l.side, l.teamname, list_filter([1, 2, 3, 4, 5], lambda n: picks[n] IS NULL) AS empty_slots,
       coalesce(list_sort(list(DISTINCT champion) FILTER (champion IS NOT NULL AND NOT coalesce(list_contains(picks, champion), false))), []) AS candidates
FROM lacking l LEFT JOIN players p ON p.gameid = l.gameid AND p.side = l.side
GROUP BY l.gameid, l.side, l.teamname, picks
