-- Reasons that block scoring a proposed match.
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
vocab AS (SELECT DISTINCT slot, champion FROM occ),
req AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY requested_at) AS _rn FROM match_requests
    ) WHERE _rn = 1
),
req_slots AS (
    SELECT request_id, match_id, side, teamname, u.slot::INTEGER AS slot, picks[u.slot] AS champion
    FROM req, unnest(range(1, len(picks) + 1)) AS u(slot)
),
rejected AS (
    SELECT match_id, side, 'unknown_team' AS reason FROM req WHERE teamname NOT IN (SELECT teamname FROM hist)
    UNION SELECT match_id, side, 'wrong_pick_count' FROM req WHERE len(picks) <> 5
    UNION SELECT r.match_id, r.side, 'unseen_champion' FROM req_slots r
        LEFT JOIN vocab v ON v.slot = r.slot AND v.champion = r.champion
        WHERE r.slot <= 5 AND v.champion IS NULL
    UNION SELECT match_id, NULL, 'bad_sides' FROM req GROUP BY match_id
        HAVING NOT (count(*) = 2 AND count(*) FILTER (WHERE side = 'Blue') = 1 AND count(*) FILTER (WHERE side = 'Red') = 1)
)
SELECT match_id, side, reason FROM rejected
