-- History team games with a null in a kept column.
WITH team_games AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY gameid, participantid ORDER BY ingested_at DESC) AS _rn
        FROM match_rows WHERE position = 'team'
    ) WHERE _rn = 1
),
hist AS (SELECT * FROM team_games WHERE league = 'LCK'),
h AS (SELECT row_number() OVER () AS _rid, * FROM hist),
v AS (
    SELECT _rid, COLUMNS(* EXCLUDE (_rid, playername, playerid, champion, damageshare, earnedgoldshare, url,
                                    dragons_type_unknown, monsterkillsenemyjungle, monsterkillsownjungle))::VARCHAR
    FROM h
),
l AS (FROM v UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS(* EXCLUDE (_rid))))),
bad AS (SELECT _rid FROM l GROUP BY _rid HAVING count(*) FILTER (WHERE val IS NULL) > 0)
SELECT gameid, side, date, teamname FROM h WHERE _rid IN (SELECT _rid FROM bad)
