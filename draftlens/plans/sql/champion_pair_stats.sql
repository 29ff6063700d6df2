-- Champions with and against each other, a team game counting each pair once.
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
drafts AS (
    SELECT m.gameid, m.participantid, m.patch, m.result,
           CASE WHEN f.gameid IS NOT NULL THEN [f.pick1, f.pick2, f.pick3, f.pick4, f.pick5]
                ELSE [m.pick1, m.pick2, m.pick3, m.pick4, m.pick5] END AS picks,
           CASE WHEN f.gameid IS NOT NULL THEN [f.ban1, f.ban2, f.ban3, f.ban4, f.ban5]
                ELSE [m.ban1, m.ban2, m.ban3, m.ban4, m.ban5] END AS bans
    FROM major m LEFT JOIN fix f ON f.gameid = m.gameid AND f.teamname = m.teamname
),
picked AS (
    SELECT DISTINCT gameid, participantid, patch, result, champion
    FROM (SELECT *, unnest(picks) AS champion FROM drafts) WHERE champion IS NOT NULL
),
pairs AS (
    SELECT DISTINCT CASE WHEN a.participantid = b.participantid THEN 'with' ELSE 'against' END AS relation,
           a.champion, b.champion AS other, a.gameid, a.participantid, a.result
    FROM picked a JOIN picked b ON a.gameid = b.gameid AND (a.participantid != b.participantid OR a.champion != b.champion)
)
SELECT relation, champion, other, count(*) AS games, sum(result)::BIGINT AS wins, sum(result) / count(*) AS winrate
FROM pairs GROUP BY ALL
