-- Share of each split value among major-league team games.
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
c AS (SELECT split AS value, count(*) AS cnt FROM major GROUP BY split),
t AS (SELECT count(*) AS all_rows, count(split) AS nonnull FROM major)
SELECT value, cnt::BIGINT AS count,
       round_even(CASE WHEN value IS NULL THEN 100.0 * cnt / all_rows ELSE 100.0 * cnt / nonnull END, 2) AS percent
FROM c, t
