-- The ten past drafts that share most champions with each request, by comparing all pairs.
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
),
past AS (
    SELECT m.gameid, m.side, m.teamname, m.date, m.result,
           CASE WHEN f.gameid IS NOT NULL THEN [f.pick1, f.pick2, f.pick3, f.pick4, f.pick5]
                ELSE [m.pick1, m.pick2, m.pick3, m.pick4, m.pick5] END AS picks
    FROM major m LEFT JOIN fix f ON f.gameid = m.gameid AND f.teamname = m.teamname
),
requested AS (SELECT request_id, any_value(picks) AS picks FROM match_requests GROUP BY request_id),
asked AS (SELECT DISTINCT request_id, unnest(picks) AS champion FROM requested),
held AS (SELECT DISTINCT gameid, side, unnest(picks) AS champion FROM past),
met AS (
    SELECT request_id, gameid, side, count(*)::INTEGER AS shared
    FROM asked JOIN held USING (champion) GROUP BY ALL HAVING count(*) >= 3
),
ranked AS (
    SELECT met.*, p.teamname, p.date, p.result, (row_number() OVER (PARTITION BY request_id
           ORDER BY shared DESC, date DESC NULLS LAST, gameid DESC, side))::INTEGER AS rank
    FROM met JOIN past p USING (gameid, side)
)
SELECT request_id, rank, gameid, side, teamname, date, shared, result FROM ranked WHERE rank <= 10
