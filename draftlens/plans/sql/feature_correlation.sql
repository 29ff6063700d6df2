-- Pairwise Pearson correlation of the economy features and the result.
WITH team_games AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY gameid, participantid ORDER BY ingested_at DESC) AS _rn
        FROM match_rows WHERE position = 'team'
    ) WHERE _rn = 1
),
hist AS (SELECT * FROM team_games WHERE league = 'LCK'),
h AS (SELECT row_number() OVER () AS _rid, earned_gpm::DOUBLE AS earned_gpm, goldat15::DOUBLE AS goldat15, goldat20::DOUBLE AS goldat20, goldat25::DOUBLE AS goldat25, golddiffat15::DOUBLE AS golddiffat15, golddiffat20::DOUBLE AS golddiffat20, golddiffat25::DOUBLE AS golddiffat25, xpdiffat20::DOUBLE AS xpdiffat20, xpdiffat25::DOUBLE AS xpdiffat25, result::DOUBLE AS result FROM hist),
l AS (FROM h UNPIVOT INCLUDE NULLS (v FOR col IN (earned_gpm, goldat15, goldat20, goldat25, golddiffat15, golddiffat20, golddiffat25, xpdiffat20, xpdiffat25, result)))
SELECT a.col AS col_a, b.col AS col_b,
       CASE WHEN regr_count(b.v, a.v) >= 2 AND regr_sxx(b.v, a.v) > 0 AND regr_syy(b.v, a.v) > 0
            THEN regr_sxy(b.v, a.v) / sqrt(regr_sxx(b.v, a.v) * regr_syy(b.v, a.v)) END AS r
FROM l a JOIN l b ON a._rid = b._rid
GROUP BY a.col, b.col
