-- Drop decision per export column among major-league team games.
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
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM major) ON COLUMNS(*) INTO NAME column_name VALUE nulls
),
n AS (SELECT count(*) AS rows FROM major)
SELECT column_name,
       CASE WHEN rows = 0 THEN NULL ELSE 100.0 * nulls / rows END AS null_percent,
       CASE WHEN rows = 0 THEN 'keep' WHEN nulls = rows THEN 'empty'
            WHEN 100.0 * nulls / rows > 70 THEN 'sparse' ELSE 'keep' END AS decision
FROM counts, n
