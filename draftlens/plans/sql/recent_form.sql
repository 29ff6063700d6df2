-- Means over each team's ten most recent history games.
WITH team_games AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY gameid, participantid ORDER BY ingested_at DESC) AS _rn
        FROM match_rows WHERE position = 'team'
    ) WHERE _rn = 1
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
tcs AS (
    SELECT teamname, champion, count(*)::BIGINT AS games, sum(result)::BIGINT AS wins,
           sum(result) / count(*) AS winrate
    FROM occ GROUP BY teamname, champion
),
hstats AS (
    SELECT h.*,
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
    FROM hist h
    LEFT JOIN tcs s1 ON s1.teamname = h.teamname AND s1.champion = h.pick1
    LEFT JOIN tcs s2 ON s2.teamname = h.teamname AND s2.champion = h.pick2
    LEFT JOIN tcs s3 ON s3.teamname = h.teamname AND s3.champion = h.pick3
    LEFT JOIN tcs s4 ON s4.teamname = h.teamname AND s4.champion = h.pick4
    LEFT JOIN tcs s5 ON s5.teamname = h.teamname AND s5.champion = h.pick5
),
recent AS (
    SELECT *, row_number() OVER (PARTITION BY teamname ORDER BY date DESC NULLS LAST, gameid DESC) AS rank
    FROM hstats
    QUALIFY rank <= 10
),
form AS (
    SELECT teamname,
        avg(kills::DOUBLE) AS kills,
        avg(deaths::DOUBLE) AS deaths,
        avg(assists::DOUBLE) AS assists,
        avg(team_kpm::DOUBLE) AS team_kpm,
        avg(ckpm::DOUBLE) AS ckpm,
        avg(gspd::DOUBLE) AS gspd,
        avg(gpr::DOUBLE) AS gpr,
        avg(gamelength::DOUBLE) AS gamelength,
        avg(firstblood::DOUBLE) AS firstblood,
        avg(dragons::DOUBLE) AS dragons,
        avg(elementaldrakes::DOUBLE) AS elementaldrakes,
        avg(firstherald::DOUBLE) AS firstherald,
        avg(heralds::DOUBLE) AS heralds,
        avg(barons::DOUBLE) AS barons,
        avg(firsttothreetowers::DOUBLE) AS firsttothreetowers,
        avg(earned_gpm::DOUBLE) AS earned_gpm,
        avg(goldat15::DOUBLE) AS goldat15,
        avg(goldat20::DOUBLE) AS goldat20,
        avg(goldat25::DOUBLE) AS goldat25,
        avg(golddiffat15::DOUBLE) AS golddiffat15,
        avg(golddiffat20::DOUBLE) AS golddiffat20,
        avg(golddiffat25::DOUBLE) AS golddiffat25,
        avg(xpdiffat20::DOUBLE) AS xpdiffat20,
        avg(xpdiffat25::DOUBLE) AS xpdiffat25,
        avg(wardsplaced::DOUBLE) AS wardsplaced,
        avg(visionscore::DOUBLE) AS visionscore,
        avg(wardskilled::DOUBLE) AS wardskilled,
        avg(controlwardsbought::DOUBLE) AS controlwardsbought,
        avg(cspm::DOUBLE) AS cspm,
        avg(minionkills::DOUBLE) AS minionkills,
        avg(monsterkills::DOUBLE) AS monsterkills,
        avg(csat15::DOUBLE) AS csat15,
        avg(csdiffat15::DOUBLE) AS csdiffat15,
        avg(csat20::DOUBLE) AS csat20,
        avg(csdiffat20::DOUBLE) AS csdiffat20,
        avg(csat25::DOUBLE) AS csat25,
        avg(csdiffat25::DOUBLE) AS csdiffat25,
        avg(damagetochampions::DOUBLE) AS damagetochampions,
        avg(damagetakenperminute::DOUBLE) AS damagetakenperminute,
        avg(damagemitigatedperminute::DOUBLE) AS damagemitigatedperminute,
        avg(firstdragon::DOUBLE) AS firstdragon,
        avg(firstbaron::DOUBLE) AS firstbaron,
        avg(firsttower::DOUBLE) AS firsttower,
        avg(firstmidtower::DOUBLE) AS firstmidtower,
        avg(turretplates::DOUBLE) AS turretplates,
        avg(winrate_pick1::DOUBLE) AS winrate_pick1,
        avg(winrate_pick2::DOUBLE) AS winrate_pick2,
        avg(winrate_pick3::DOUBLE) AS winrate_pick3,
        avg(winrate_pick4::DOUBLE) AS winrate_pick4,
        avg(winrate_pick5::DOUBLE) AS winrate_pick5,
        avg(count_pick1::DOUBLE) AS count_pick1,
        avg(count_pick2::DOUBLE) AS count_pick2,
        avg(count_pick3::DOUBLE) AS count_pick3,
        avg(count_pick4::DOUBLE) AS count_pick4,
        avg(count_pick5::DOUBLE) AS count_pick5
    FROM recent GROUP BY teamname
)
SELECT * FROM form
