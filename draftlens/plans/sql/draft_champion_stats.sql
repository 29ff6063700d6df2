-- Per requested pick, games and win rates at four grains.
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
grains AS (
    SELECT 'team' AS grain, teamname, slot, champion, count(*)::BIGINT AS games, avg(result) AS winrate
    FROM occ GROUP BY teamname, slot, champion
    UNION ALL
    SELECT 'overall', NULL, slot, champion, count(*)::BIGINT, avg(result) FROM occ GROUP BY slot, champion
    UNION ALL
    SELECT 'team_all_pick', teamname, NULL, champion, count(*)::BIGINT, avg(result)
    FROM occ WHERE first_in_row GROUP BY teamname, champion
    UNION ALL
    SELECT 'overall_all_pick', NULL, NULL, champion, count(*)::BIGINT, avg(result)
    FROM occ WHERE first_in_row GROUP BY champion
),
req AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY requested_at) AS _rn FROM match_requests
    ) WHERE _rn = 1
),
req_slots AS (
    SELECT request_id, match_id, side, teamname, u.slot::INTEGER AS slot, picks[u.slot] AS champion
    FROM req, unnest(range(1, len(picks) + 1)) AS u(slot)
),
dcs AS (
    SELECT r.request_id, r.match_id, r.side, r.slot, r.champion,
           coalesce(t.games, 0)::BIGINT AS team_games, coalesce(t.winrate, 0.0) AS team_winrate,
           coalesce(o.games, 0)::BIGINT AS overall_games, coalesce(o.winrate, 0.0) AS overall_winrate,
           coalesce(ta.games, 0)::BIGINT AS team_all_pick_games, coalesce(ta.winrate, 0.0) AS team_all_pick_winrate,
           coalesce(oa.games, 0)::BIGINT AS overall_all_pick_games,
           coalesce(oa.winrate, 0.0) AS overall_all_pick_winrate
    FROM req_slots r
    LEFT JOIN grains t ON t.grain = 'team' AND t.teamname = r.teamname AND t.slot = r.slot AND t.champion = r.champion
    LEFT JOIN grains o ON o.grain = 'overall' AND o.slot = r.slot AND o.champion = r.champion
    LEFT JOIN grains ta ON ta.grain = 'team_all_pick' AND ta.teamname = r.teamname AND ta.champion = r.champion
    LEFT JOIN grains oa ON oa.grain = 'overall_all_pick' AND oa.champion = r.champion
)
SELECT * FROM dcs
