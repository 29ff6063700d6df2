-- Side probabilities scaled to sum to one per game.
WITH t AS (SELECT *, sum(p_win) OVER (PARTITION BY model, stage, gameid) AS total FROM model_scores)
SELECT model, stage, gameid, side, CASE WHEN total <> 0 THEN p_win / total END AS p_match FROM t
