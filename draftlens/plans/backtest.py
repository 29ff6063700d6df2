"""Replaying history month by month, to see what the predictor would have been worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.functions.constants import BASE_PARAMS, MODEL_FEATURES, MODEL_MEASURES, PICK_COLUMNS, PICK_STAT_COLUMNS
from draftlens.operators import drafts as dr
from draftlens.operators import features as fo
from draftlens.operators import form as fm
from draftlens.operators import models as mo
from draftlens.plans.drafts import materialized_history
from draftlens.session import work_path

PARALLELISM = 4


def features_before_games(history: DataFrame) -> DataFrame:
    """gameid, side, teamname, month, result and the 55 features of every dated game as known before it was played."""
    form = fm.leak_free_recent_form(history, MODEL_MEASURES).select("gameid", "side", *MODEL_MEASURES)
    stats = dr.leak_free_pick_stats(history).select("gameid", "side", *PICK_STAT_COLUMNS)
    picks = fo.encode_features(history.where(F.col("date").isNotNull()).select(
        "gameid", "side", "teamname", F.substring("date", 1, 7).alias("month"), "result", *PICK_COLUMNS), dr.encode_picks(history))
    rows = picks.join(stats, ["gameid", "side"]).join(form, ["gameid", "side"])
    return rows.select("gameid", "side", "teamname", "month", "result", *[F.col(c).cast("double") for c in MODEL_FEATURES])


def replay(spark: SparkSession, rows: DataFrame, out: str, params: dict | None = None) -> DataFrame:
    """Score each month's rows with a forest fitted on all earlier months, and write them under ``out``.

    Months without both a win and a loss before them are left out. Every month is a fit of its own, so they run
    side by side. The list of months is as long as history has months.
    """
    months = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.sum("result").alias("wins")).orderBy("month").collect()
    schema = "gameid string, side string, teamname string, month string, train_rows bigint, result int, p_win double"
    tasks, before, wins = [], 0, 0

    def score(month: str, train_rows: int) -> str:
        train = rows.where(F.col("month") < month).coalesce(mo.training_partitions(train_rows, spark.sparkContext.defaultParallelism))
        fitted = mo.fit("random_forest", params or BASE_PARAMS["random_forest"], train)
        scored = fitted.score(rows.where(F.col("month") == month)).withColumn("train_rows", F.lit(train_rows).cast("long"))
        scored.select("gameid", "side", "teamname", "month", "train_rows", "result", "p_win").write.parquet(f"{out}/{month}")
        return f"{out}/{month}"

    for month in months:
        if 0 < wins < before:
            tasks.append(lambda m=month.month, n=before: score(m, n))
        before, wins = before + month.n, wins + month.wins
    paths = mo.run_parallel(tasks, PARALLELISM)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def backtest_predictor(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each history game's win probability from earlier games only, beside its result; accuracy per month is written."""
    out = out or work_path(spark, "backtest")
    features_before_games(materialized_history(spark, root)).write.mode("errorifexists").parquet(f"{out}/features")
    scored = replay(spark, spark.read.parquet(f"{out}/features"), f"{out}/months")
    correct = F.avg(((F.col("p_win") > 0.5) == (F.col("result") == 1)).cast("double"))
    scored.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), correct.alias("accuracy")).write.mode("errorifexists").parquet(
        f"{out}/accuracy")
    total = F.sum("p_win").over(Window.partitionBy("gameid"))
    return scored.withColumn("p_match", F.when(total != 0, F.col("p_win") / total))
