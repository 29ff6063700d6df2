"""What stated win probabilities are worth, by isotonic regression.

Neighbouring probabilities whose observed shares of wins fall are pooled until the shares never fall. Pools found
within a range of probabilities stay together in the whole, so every range is pooled in its own task first. What is
left has strictly rising shares. Rising fractions need ever larger denominators, so of N scored rows at most about
N ** (2/3) pools remain for the last step, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pool_falling_shares(rows: list[int], wins: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The first entry of the pool that each entry belongs to, and the pool's share of wins."""
    pools: list[tuple[int, int, int]] = []
    for i, (n, won) in enumerate(zip(rows, wins, strict=True)):
        first = i
        # Whole numbers, so that equal shares are seen as equal.
        while pools and pools[-1][2] * n >= won * pools[-1][1]:
            first, before, before_won = pools.pop()
            n, won = n + before, won + before_won
        pools.append((first, n, won))
    firsts = np.array([p[0] for p in pools], dtype=np.int64)
    sizes = np.diff(np.append(firsts, len(rows)))
    return np.repeat(firsts, sizes), np.repeat([p[2] / p[1] for p in pools], sizes)


def calibrated_probabilities(scores: DataFrame) -> DataFrame:
    """Per model, stage and p_win: rows, wins, and the never falling share of wins closest to the results."""
    keys = ["model", "stage"]
    counted = scores.where("p_win IS NOT NULL").groupBy(*keys, "p_win").agg(
        F.count(F.lit(1)).alias("scored"), F.sum("result").cast("long").alias("wins"))

    def pool_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            for _, part in pd.concat(parts).groupby(keys):
                part = part.sort_values("p_win")
                first, _ = pool_falling_shares(part["scored"].tolist(), part["wins"].tolist())
                yield part.assign(pool=part["p_win"].to_numpy()[first])

    def pool_all(pools: pd.DataFrame) -> pd.DataFrame:
        pools = pools.sort_values("pool")
        _, share = pool_falling_shares(pools["scored"].tolist(), pools["wins"].tolist())
        return pools.assign(calibrated=share)[[*keys, "pool", "calibrated"]]

    # Written once: the ranges must be the same for both uses.
    ranges = counted.repartitionByRange(*keys, "p_win").mapInPandas(
        pool_range, "model string, stage string, p_win double, scored long, wins long, pool double").checkpoint(eager=True)
    pools = ranges.groupBy(*keys, "pool").agg(F.sum("scored").alias("scored"), F.sum("wins").alias("wins"))
    shares = pools.groupBy(*keys).applyInPandas(pool_all, "model string, stage string, pool double, calibrated double")
    return ranges.join(shares, [*keys, "pool"]).select(*keys, "p_win", "scored", "wins", "calibrated")
