-- Key columns of the LCK training table.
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
cur AS (
    SELECT m.* EXCLUDE (ban1, ban2, ban3, ban4, ban5, pick1, pick2, pick3, pick4, pick5),
           CASE WHEN f.gameid IS NOT NULL THEN f.ban1 ELSE m.ban1 END AS ban1,
           CASE WHEN f.gameid IS NOT NULL THEN f.ban2 ELSE m.ban2 END AS ban2,
           CASE WHEN f.gameid IS NOT NULL THEN f.ban3 ELSE m.ban3 END AS ban3,
           CASE WHEN f.gameid IS NOT NULL THEN f.ban4 ELSE m.ban4 END AS ban4,
           CASE WHEN f.gameid IS NOT NULL THEN f.ban5 ELSE m.ban5 END AS ban5,
           CASE WHEN f.gameid IS NOT NULL THEN f.pick1 ELSE m.pick1 END AS pick1,
           CASE WHEN f.gameid IS NOT NULL THEN f.pick2 ELSE m.pick2 END AS pick2,
           CASE WHEN f.gameid IS NOT NULL THEN f.pick3 ELSE m.pick3 END AS pick3,
           CASE WHEN f.gameid IS NOT NULL THEN f.pick4 ELSE m.pick4 END AS pick4,
           CASE WHEN f.gameid IS NOT NULL THEN f.pick5 ELSE m.pick5 END AS pick5
    FROM major m LEFT JOIN fix f ON f.gameid = m.gameid AND f.teamname = m.teamname
    WHERE m.year IN (2023, 2024) AND m.league = 'LCK'
),
cocc AS (
    SELECT teamname, result, champion
    FROM (SELECT teamname, result, unnest([pick1, pick2, pick3, pick4, pick5]) AS champion FROM cur)
    WHERE champion IS NOT NULL
),
ctcs AS (
    SELECT teamname, champion, count(*)::BIGINT AS games, sum(result) / count(*) AS winrate FROM cocc GROUP BY teamname, champion
),
train AS (
    SELECT c.*, strptime(c.date, '%Y-%m-%d %H:%M:%S') AS date_ts,
           c.doublekills + c.triplekills + c.quadrakills + c.pentakills AS multikills,
           coalesce(s1.winrate, 0.0) AS winrate_pick1,
           coalesce(s2.winrate, 0.0) AS winrate_pick2,
           coalesce(s3.winrate, 0.0) AS winrate_pick3,
           coalesce(s4.winrate, 0.0) AS winrate_pick4,
           coalesce(s5.winrate, 0.0) AS winrate_pick5,
           coalesce(s1.games, 0)::BIGINT AS count_pick1,
           coalesce(s2.games, 0)::BIGINT AS count_pick2,
           coalesce(s3.games, 0)::BIGINT AS count_pick3,
           coalesce(s4.games, 0)::BIGINT AS count_pick4,
           coalesce(s5.games, 0)::BIGINT AS count_pick5
    FROM cur c
    LEFT JOIN ctcs s1 ON s1.teamname = c.teamname AND s1.champion = c.pick1
    LEFT JOIN ctcs s2 ON s2.teamname = c.teamname AND s2.champion = c.pick2
    LEFT JOIN ctcs s3 ON s3.teamname = c.teamname AND s3.champion = c.pick3
    LEFT JOIN ctcs s4 ON s4.teamname = c.teamname AND s4.champion = c.pick4
    LEFT JOIN ctcs s5 ON s5.teamname = c.teamname AND s5.champion = c.pick5
)
SELECT gameid, side, teamname, date_ts AS date, result, pick1, pick2, pick3, pick4, pick5,
       gamelength::DOUBLE AS gamelength, multikills, winrate_pick1, winrate_pick2, winrate_pick3, winrate_pick4, winrate_pick5, count_pick1, count_pick2, count_pick3, count_pick4, count_pick5 FROM train
