"""An export cut into slices by arrival time (``ingested_at``), all written in one pass over its rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def arrival_cuts(rows: DataFrame, slices: int) -> list[int]:
    """Where to cut ``rows`` into about equal slices: approximate quantiles of ``ingested_at``, in microseconds."""
    micros = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    shares = [i / slices for i in range(1, slices)]
    return sorted(set(rows.select(F.percentile_approx(micros, shares, 10000)).first()[0] or [])) if shares else []


def write_slices(rows: DataFrame, path: str, cuts: Sequence[int]) -> None:
    """Write each slice of ``rows`` to a folder of its own; a slice ends with the rows that arrived at its cut.

    With cuts, a row without ``ingested_at`` belongs to no slice.
    """
    micros = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    number = sum(((micros > F.lit(cut)).cast("int") for cut in cuts), F.lit(0))
    rows.withColumn("_slice", number).where("_slice IS NOT NULL").write.mode("errorifexists").partitionBy("_slice").parquet(path)


def read_slice(spark: SparkSession, path: str, number: int) -> DataFrame:
    """One written slice; without rows if none fell into it."""
    return spark.read.parquet(path).where(F.col("_slice") == number).drop("_slice")
