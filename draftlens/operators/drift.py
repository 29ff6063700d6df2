"""How far a month's values have moved from those of all earlier months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def feature_drift(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per ``month`` of ``rows`` and feature: the largest distance between the two distributions of its values.

    That is the two-sample Kolmogorov-Smirnov statistic of the month against all earlier ones. Values are counted before
    they are compared, so the work follows the number of different values, not of games. Nulls count nowhere; without
    values on both sides the drift is null.
    """
    values = rows.select("month", *[F.col(c).cast("double").alias(c) for c in features]).unpivot(
        "month", list(features), "feature", "value")
    counted = values.groupBy("month", "feature", "value").agg(F.count("value").alias("n"))
    earlier = Window.partitionBy("feature").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    totals = counted.groupBy("month", "feature").agg(F.sum("n").alias("new_values")).withColumn(
        "old_values", F.coalesce(F.sum("new_values").over(earlier), F.lit(0)))

    own = counted.where("value IS NOT NULL").withColumnRenamed("month", "played")
    compared = own.join(totals, "feature").where("played <= month").groupBy(
        "month", "feature", "value", "new_values", "old_values").agg(
        F.sum(F.when(F.col("played") == F.col("month"), F.col("n")).otherwise(0)).alias("new"),
        F.sum(F.when(F.col("played") < F.col("month"), F.col("n")).otherwise(0)).alias("old"))
    up_to = Window.partitionBy("month", "feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    distance = F.abs(F.try_divide(F.sum("new").over(up_to), "new_values") - F.try_divide(F.sum("old").over(up_to), "old_values"))
    drift = compared.select("month", "feature", distance.alias("distance")).groupBy("month", "feature").agg(
        F.max("distance").alias("drift"))
    return totals.join(drift, ["month", "feature"], "left").select("month", "feature", "new_values", "old_values", "drift")
