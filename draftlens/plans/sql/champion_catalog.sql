-- Champions picked in history.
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
)
SELECT DISTINCT champion FROM occ
