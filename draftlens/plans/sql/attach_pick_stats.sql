-- Team win rate and games with each pick of each history row.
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
)
SELECT gameid, side, teamname, winrate_pick1, winrate_pick2, winrate_pick3, winrate_pick4, winrate_pick5, count_pick1, count_pick2, count_pick3, count_pick4, count_pick5 FROM hstats
