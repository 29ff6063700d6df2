-- The 55 model features and the label of each training row.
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
hist AS (SELECT * FROM team_games WHERE league = 'LCK'),
occ AS (
    SELECT gameid, side, teamname, result, u.s.slot AS slot, u.s.champion AS champion,
           u.s.slot = list_position([pick1, pick2, pick3, pick4, pick5], u.s.champion) AS first_in_row
    FROM hist, unnest([
        {'slot': 1, 'champion': pick1}, {'slot': 2, 'champion': pick2}, {'slot': 3, 'champion': pick3},
        {'slot': 4, 'champion': pick4}, {'slot': 5, 'champion': pick5}
    ]) AS u(s)
    WHERE u.s.champion IS NOT NULL
),
codes AS (
    SELECT slot, champion, (row_number() OVER (PARTITION BY slot ORDER BY champion) - 1)::INTEGER AS code
    FROM (SELECT DISTINCT slot, champion FROM occ)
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
SELECT t.gameid, t.side,
       e1.code::INTEGER AS pick1_encoded,
       e2.code::INTEGER AS pick2_encoded,
       e3.code::INTEGER AS pick3_encoded,
       e4.code::INTEGER AS pick4_encoded,
       e5.code::INTEGER AS pick5_encoded,
       t.winrate_pick1,
       t.winrate_pick2,
       t.winrate_pick3,
       t.winrate_pick4,
       t.winrate_pick5,
       t.count_pick1,
       t.count_pick2,
       t.count_pick3,
       t.count_pick4,
       t.count_pick5,
       t.kills::DOUBLE AS kills,
       t.deaths::DOUBLE AS deaths,
       t.assists::DOUBLE AS assists,
       t.team_kpm::DOUBLE AS team_kpm,
       t.ckpm::DOUBLE AS ckpm,
       t.gspd::DOUBLE AS gspd,
       t.gpr::DOUBLE AS gpr,
       t.gamelength::DOUBLE AS gamelength,
       t.firstblood::DOUBLE AS firstblood,
       t.dragons::DOUBLE AS dragons,
       t.elementaldrakes::DOUBLE AS elementaldrakes,
       t.firstherald::DOUBLE AS firstherald,
       t.heralds::DOUBLE AS heralds,
       t.barons::DOUBLE AS barons,
       t.firsttothreetowers::DOUBLE AS firsttothreetowers,
       t.earned_gpm::DOUBLE AS earned_gpm,
       CASE WHEN t.goldat15 IS NULL AND t.gamelength < 900 AND t.datacompleteness = 'complete' THEN 0.0 ELSE t.goldat15::DOUBLE END AS goldat15,
       CASE WHEN t.goldat20 IS NULL AND t.gamelength < 1200 AND t.datacompleteness = 'complete' THEN 0.0 ELSE t.goldat20::DOUBLE END AS goldat20,
       CASE WHEN t.goldat25 IS NULL AND t.gamelength < 1500 AND t.datacompleteness = 'complete' THEN 0.0 ELSE t.goldat25::DOUBLE END AS goldat25,
       CASE WHEN t.golddiffat15 IS NULL AND t.gamelength < 900 AND t.datacompleteness = 'complete' THEN 0.0 ELSE t.golddiffat15::DOUBLE END AS golddiffat15,
       CASE WHEN t.golddiffat20 IS NULL AND t.gamelength < 1200 AND t.datacompleteness = 'complete' THEN 0.0 ELSE t.golddiffat20::DOUBLE END AS golddiffat20,
       CASE WHEN t.golddiffat25 IS NULL AND t.gamelength < 1500 AND t.datacompleteness = 'complete' THEN 0.0 ELSE t.golddiffat25::DOUBLE END AS golddiffat25,
       CASE WHEN t.xpdiffat20 IS NULL AND t.gamelength < 1200 AND t.datacompleteness = 'complete' THEN 0.0 ELSE t.xpdiffat20::DOUBLE END AS xpdiffat20,
       CASE WHEN t.xpdiffat25 IS NULL AND t.gamelength < 1500 AND t.datacompleteness = 'complete' THEN 0.0 ELSE t.xpdiffat25::DOUBLE END AS xpdiffat25,
       t.wardsplaced::DOUBLE AS wardsplaced,
       t.visionscore::DOUBLE AS visionscore,
       t.wardskilled::DOUBLE AS wardskilled,
       t.controlwardsbought::DOUBLE AS controlwardsbought,
       t.cspm::DOUBLE AS cspm,
       t.minionkills::DOUBLE AS minionkills,
       t.monsterkills::DOUBLE AS monsterkills,
       CASE WHEN t.csat15 IS NULL AND t.gamelength < 900 AND t.datacompleteness = 'complete' THEN 0.0 ELSE t.csat15::DOUBLE END AS csat15,
       CASE WHEN t.csdiffat15 IS NULL AND t.gamelength < 900 AND t.datacompleteness = 'complete' THEN 0.0 ELSE t.csdiffat15::DOUBLE END AS csdiffat15,
       CASE WHEN t.csat20 IS NULL AND t.gamelength < 1200 AND t.datacompleteness = 'complete' THEN 0.0 ELSE t.csat20::DOUBLE END AS csat20,
       CASE WHEN t.csdiffat20 IS NULL AND t.gamelength < 1200 AND t.datacompleteness = 'complete' THEN 0.0 ELSE t.csdiffat20::DOUBLE END AS csdiffat20,
       CASE WHEN t.csat25 IS NULL AND t.gamelength < 1500 AND t.datacompleteness = 'complete' THEN 0.0 ELSE t.csat25::DOUBLE END AS csat25,
       CASE WHEN t.csdiffat25 IS NULL AND t.gamelength < 1500 AND t.datacompleteness = 'complete' THEN 0.0 ELSE t.csdiffat25::DOUBLE END AS csdiffat25,
       t.damagetochampions::DOUBLE AS damagetochampions,
       t.damagetakenperminute::DOUBLE AS damagetakenperminute,
       t.damagemitigatedperminute::DOUBLE AS damagemitigatedperminute,
       t.result
FROM train t
LEFT JOIN codes e1 ON e1.slot = 1 AND e1.champion = t.pick1
LEFT JOIN codes e2 ON e2.slot = 2 AND e2.champion = t.pick2
LEFT JOIN codes e3 ON e3.slot = 3 AND e3.champion = t.pick3
LEFT JOIN codes e4 ON e4.slot = 4 AND e4.champion = t.pick4
LEFT JOIN codes e5 ON e5.slot = 5 AND e5.champion = t.pick5
