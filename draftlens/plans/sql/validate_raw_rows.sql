-- Export rows breaking a basic rule, one row per rule.
WITH checks AS (
    SELECT gameid, participantid, ingested_at, [
        CASE WHEN coalesce(position IN ('top', 'jng', 'mid', 'bot', 'sup', 'team'), false) THEN NULL ELSE 'bad_position' END,
        CASE WHEN coalesce(side IN ('Blue', 'Red'), false) THEN NULL ELSE 'bad_side' END,
        CASE WHEN coalesce((participantid BETWEEN 1 AND 5 AND side = 'Blue' AND position IN ('top', 'jng', 'mid', 'bot', 'sup'))
                        OR (participantid BETWEEN 6 AND 10 AND side = 'Red' AND position IN ('top', 'jng', 'mid', 'bot', 'sup'))
                        OR (participantid = 100 AND side = 'Blue' AND position = 'team')
                        OR (participantid = 200 AND side = 'Red' AND position = 'team'), false)
             THEN NULL ELSE 'bad_participant' END,
        CASE WHEN coalesce(result IN (0, 1), false) THEN NULL ELSE 'bad_result' END,
        CASE WHEN coalesce(gamelength > 0, false) THEN NULL ELSE 'bad_gamelength' END,
        CASE WHEN coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                           AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
             THEN NULL ELSE 'bad_date' END
    ] AS reasons
    FROM match_rows
)
SELECT DISTINCT gameid, participantid, ingested_at, reason
FROM checks, unnest(reasons) AS u(reason) WHERE reason IS NOT NULL
