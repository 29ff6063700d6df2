-- Picks, bans, presence and win rate of each champion per patch.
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
banned AS (
    SELECT DISTINCT gameid, participantid, patch, champion
    FROM (SELECT *, unnest(bans) AS champion FROM drafts) WHERE champion IS NOT NULL
),
games AS (SELECT patch, count(DISTINCT gameid) AS games FROM drafts GROUP BY patch),
seen AS (
    SELECT patch, champion, count(DISTINCT gameid) AS present
    FROM (SELECT patch, champion, gameid FROM picked UNION ALL SELECT patch, champion, gameid FROM banned) GROUP BY ALL
),
p AS (SELECT patch, champion, count(*) AS picks, avg(result) AS winrate FROM picked GROUP BY ALL),
b AS (SELECT patch, champion, count(*) AS bans FROM banned GROUP BY ALL)
SELECT patch, champion, games, coalesce(picks, 0) AS picks, coalesce(bans, 0) AS bans, present / games AS presence, winrate
FROM seen JOIN games USING (patch) LEFT JOIN p USING (patch, champion) LEFT JOIN b USING (patch, champion)
