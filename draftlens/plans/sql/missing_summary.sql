-- Null cells over the whole major-league team-game table.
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
counts AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM major) ON COLUMNS(*) INTO NAME column_name VALUE missing_count
),
n AS (SELECT count(*) AS rows FROM major)
SELECT sum(missing_count)::BIGINT AS total_missing,
       count(*) FILTER (WHERE missing_count > 0)::BIGINT AS columns_with_missing,
       CASE WHEN max(rows) = 0 THEN NULL ELSE 100.0 * sum(missing_count) / (max(rows) * count(*)) END AS missing_percent
FROM counts, n
