-- Requests with misspelt team and champion names replaced by the one known name that looks the same.
WITH known AS (
    SELECT DISTINCT kind, name, regexp_replace(lower(strip_accents(name)), '[^\p{L}\p{Nd}]', '', 'g') AS plain FROM (
        SELECT 'team' AS kind, teamname AS name FROM match_rows WHERE teamname != 'unknown team'
        UNION ALL SELECT 'champion', champion FROM match_rows
        UNION ALL SELECT 'champion', unnest([ban1, ban2, ban3, ban4, ban5, pick1, pick2, pick3, pick4, pick5]) FROM match_rows
    ) WHERE name IS NOT NULL
),
single AS (SELECT kind, plain, min(name) AS known FROM known WHERE plain != '' GROUP BY kind, plain HAVING count(*) = 1),
requested AS (
    SELECT request_id, any_value(match_id) AS match_id, any_value(side) AS side, [any_value(teamname)] || any_value(picks) AS names
    FROM match_requests GROUP BY request_id
),
places AS (
    SELECT request_id, match_id, side, names[place] AS name, place, CASE WHEN place = 1 THEN 'team' ELSE 'champion' END AS kind
    FROM (SELECT *, unnest(range(1, len(names) + 1)) AS place FROM requested)
),
found AS (
    SELECT p.*, p.name IS NOT NULL AND k.name IS NULL AS strange, s.known
    FROM places p LEFT JOIN known k ON k.kind = p.kind AND k.name = p.name
    LEFT JOIN single s ON s.kind = p.kind AND s.plain = regexp_replace(lower(strip_accents(p.name)), '[^\p{L}\p{Nd}]', '', 'g')
),
fixed AS (SELECT *, CASE WHEN strange THEN coalesce(known, name) ELSE name END AS new FROM found)
SELECT request_id, match_id, side, max(new) FILTER (WHERE place = 1) AS teamname,
       coalesce(list(new ORDER BY place) FILTER (WHERE place > 1), []) AS picks,
       (count(*) FILTER (WHERE strange AND known IS NOT NULL))::INTEGER AS repaired,
       (count(*) FILTER (WHERE strange AND known IS NULL))::INTEGER AS unresolved
FROM fixed GROUP BY request_id, match_id, side
