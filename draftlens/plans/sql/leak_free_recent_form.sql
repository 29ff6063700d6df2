-- Means of each team's previous ten history games.
WITH team_games AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY gameid, participantid ORDER BY ingested_at DESC) AS _rn
        FROM match_rows WHERE position = 'team'
    ) WHERE _rn = 1
),
hist AS (SELECT * FROM team_games WHERE league = 'LCK')
SELECT gameid, side, teamname, (count(*) OVER (PARTITION BY teamname ORDER BY date ASC NULLS LAST, gameid ASC ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))::INTEGER AS games_used,
       avg(kills::DOUBLE) OVER (PARTITION BY teamname ORDER BY date ASC NULLS LAST, gameid ASC ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS kills,
       avg(deaths::DOUBLE) OVER (PARTITION BY teamname ORDER BY date ASC NULLS LAST, gameid ASC ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS deaths,
       avg(assists::DOUBLE) OVER (PARTITION BY teamname ORDER BY date ASC NULLS LAST, gameid ASC ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS assists,
       avg(team_kpm::DOUBLE) OVER (PARTITION BY teamname ORDER BY date ASC NULLS LAST, gameid ASC ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS team_kpm,
       avg(ckpm::DOUBLE) OVER (PARTITION BY teamname ORDER BY date ASC NULLS LAST, gameid ASC ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS ckpm,
       avg(gspd::DOUBLE) OVER (PARTITION BY teamname ORDER BY date ASC NULLS LAST, gameid ASC ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS gspd,
       avg(gpr::DOUBLE) OVER (PARTITION BY teamname ORDER BY date ASC NULLS LAST, gameid ASC ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS gpr,
       avg(gamelength::DOUBLE) OVER (PARTITION BY teamname ORDER BY date ASC NULLS LAST, gameid ASC ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS gamelength
FROM hist
