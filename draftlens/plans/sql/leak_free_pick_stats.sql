-- Per-pick team win rates from strictly earlier history games.
WITH team_games AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY gameid, participantid ORDER BY ingested_at DESC) AS _rn
        FROM match_rows WHERE position = 'team'
    ) WHERE _rn = 1
),
hist AS (SELECT * FROM team_games WHERE league = 'LCK'),
per_row AS (
    SELECT gameid, side, teamname, champion, date, any_value(result) AS result, count(*) AS n
    FROM (SELECT gameid, side, teamname, date, result, unnest([pick1, pick2, pick3, pick4, pick5]) AS champion FROM hist)
    WHERE champion IS NOT NULL GROUP BY gameid, side, teamname, champion, date
),
prior AS (
    SELECT gameid, side, champion,
           coalesce(sum(n) OVER (PARTITION BY teamname, champion ORDER BY date ASC NULLS LAST, gameid ASC, side ASC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS g,
           coalesce(sum(n * result) OVER (PARTITION BY teamname, champion ORDER BY date ASC NULLS LAST, gameid ASC, side ASC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS w
    FROM per_row
)
SELECT h.gameid, h.side, h.teamname,
       coalesce(CASE WHEN p1.g > 0 THEN p1.w / p1.g END, 0.0) AS winrate_pick1,
       coalesce(CASE WHEN p2.g > 0 THEN p2.w / p2.g END, 0.0) AS winrate_pick2,
       coalesce(CASE WHEN p3.g > 0 THEN p3.w / p3.g END, 0.0) AS winrate_pick3,
       coalesce(CASE WHEN p4.g > 0 THEN p4.w / p4.g END, 0.0) AS winrate_pick4,
       coalesce(CASE WHEN p5.g > 0 THEN p5.w / p5.g END, 0.0) AS winrate_pick5,
       coalesce(p1.g, 0)::BIGINT AS count_pick1,
       coalesce(p2.g, 0)::BIGINT AS count_pick2,
       coalesce(p3.g, 0)::BIGINT AS count_pick3,
       coalesce(p4.g, 0)::BIGINT AS count_pick4,
       coalesce(p5.g, 0)::BIGINT AS count_pick5
FROM hist h
LEFT JOIN prior p1 ON p1.gameid = h.gameid AND p1.side = h.side AND p1.champion = h.pick1
LEFT JOIN prior p2 ON p2.gameid = h.gameid AND p2.side = h.side AND p2.champion = h.pick2
LEFT JOIN prior p3 ON p3.gameid = h.gameid AND p3.side = h.side AND p3.champion = h.pick3
LEFT JOIN prior p4 ON p4.gameid = h.gameid AND p4.side = h.side AND p4.champion = h.pick4
LEFT JOIN prior p5 ON p5.gameid = h.gameid AND p5.side = h.side AND p5.champion = h.pick5
