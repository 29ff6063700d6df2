-- Null count and percent per column among major-league team games.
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
SELECT column_name, missing_count::BIGINT AS missing_count, 100.0 * missing_count / rows AS missing_percent
FROM counts, n WHERE missing_count > 0
