-- Draft columns after the latest matching correction.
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
fix AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY gameid, teamname ORDER BY fix_id DESC) AS _rn FROM draft_fixes
    ) WHERE _rn = 1
)
SELECT m.gameid, m.side, m.teamname,
           CASE WHEN f.gameid IS NOT NULL THEN f.ban1 ELSE m.ban1 END AS ban1,
           CASE WHEN f.gameid IS NOT NULL THEN f.ban2 ELSE m.ban2 END AS ban2,
           CASE WHEN f.gameid IS NOT NULL THEN f.ban3 ELSE m.ban3 END AS ban3,
           CASE WHEN f.gameid IS NOT NULL THEN f.ban4 ELSE m.ban4 END AS ban4,
           CASE WHEN f.gameid IS NOT NULL THEN f.ban5 ELSE m.ban5 END AS ban5,
           CASE WHEN f.gameid IS NOT NULL THEN f.pick1 ELSE m.pick1 END AS pick1,
           CASE WHEN f.gameid IS NOT NULL THEN f.pick2 ELSE m.pick2 END AS pick2,
           CASE WHEN f.gameid IS NOT NULL THEN f.pick3 ELSE m.pick3 END AS pick3,
           CASE WHEN f.gameid IS NOT NULL THEN f.pick4 ELSE m.pick4 END AS pick4,
           CASE WHEN f.gameid IS NOT NULL THEN f.pick5 ELSE m.pick5 END AS pick5,
           f.gameid IS NOT NULL AS corrected
FROM major m LEFT JOIN fix f ON f.gameid = m.gameid AND f.teamname = m.teamname
