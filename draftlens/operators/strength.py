"""Team strengths that allow for opponents and side (a Bradley-Terry model with a penalty)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST_LAST_STEP = 1e-11


def team_meetings(games: DataFrame) -> DataFrame:
    """How often each team met each other one on the Blue side, and won there.

    Only games count that have one row for each side, two different teams and one winner.
    """
    def of(side: str, column: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(column)))

    decided = games.groupBy("gameid").agg(
        F.count(F.lit(1)).alias("n"), of("Blue", "teamname").alias("blue"), of("Red", "teamname").alias("red"),
        of("Blue", "result").alias("won"), of("Red", "result").alias("lost")).where("n = 2 AND blue != red AND won + lost = 1")
    return decided.groupBy("blue", "red").agg(F.count(F.lit(1)).alias("games"), F.sum("won").alias("wins"))


def fit_strengths(meetings: pd.DataFrame) -> tuple[pd.DataFrame, float]:
    """Each team's games, wins, expected wins and strength, and the Blue side's advantage.

    Newton's method on the penalised log likelihood, which has one maximum.
    """
    teams, index = np.unique(meetings[["blue", "red"]].to_numpy(dtype=object).ravel(), return_inverse=True)
    blue, red = index.reshape(-1, 2).T
    games, wins = (meetings[c].to_numpy(dtype=float) for c in ("games", "wins"))
    k = len(teams)
    side = np.full(len(meetings), k)

    def log_odds(x: np.ndarray) -> np.ndarray:
        """Of a win on the Blue side: its strength less the Red one's, plus the side's advantage."""
        return x[blue] - x[red] + x[k]

    def value(x: np.ndarray) -> float:
        odds = log_odds(x)
        return float(wins @ odds - games @ np.logaddexp(0, odds) - x @ x / 2)

    x, step = np.zeros(k + 1), np.ones(k + 1)
    while np.abs(step).max() > LARGEST_LAST_STEP:
        p = 1 / (1 + np.exp(-log_odds(x)))
        slope, curvature = -x, np.eye(k + 1)
        for one, sign in ((blue, 1), (red, -1), (side, 1)):
            np.add.at(slope, one, sign * (wins - games * p))
            for other, other_sign in ((blue, 1), (red, -1), (side, 1)):
                np.add.at(curvature, (one, other), sign * other_sign * games * p * (1 - p))
        step = np.linalg.solve(curvature, slope)
        # Near the maximum a full step is right, and the value no longer tells.
        while np.abs(step).max() > 1e-6 and value(x + step) < value(x):
            step = step / 2
        x = x + step
    p = 1 / (1 + np.exp(-log_odds(x)))

    def total(of_blue: np.ndarray, of_red: np.ndarray) -> np.ndarray:
        return np.bincount(blue, of_blue, k) + np.bincount(red, of_red, k)

    rated = pd.DataFrame({
        "teamname": teams, "games": total(games, games).astype(np.int64), "wins": total(wins, games - wins).astype(np.int64),
        "expected_wins": total(games * p, games * (1 - p)), "strength": x[:k]})
    return rated, float(x[k])
