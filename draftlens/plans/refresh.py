"""Batch upkeep jobs: merging newly landed export rows, and the nightly refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.session import work_path
from draftlens.sources.tables import major_team_games, match_requests, match_rows
from draftlens.streaming.jobs import upsert_batches
from draftlens.streaming.keyed_table import read_keyed

UPSERT_COLUMNS = ("gameid", "participantid", "league", "teamname", "result", "kills", "deaths", "assists",
                  "pick1", "pick2", "pick3", "pick4", "pick5", "ingested_at")


def upsert_team_games(spark: SparkSession, root: str, table: str | None = None, batches: int = 8) -> DataFrame:
    """Merge the export into a keyed team-game table slice by slice of ``ingested_at``.

    The stored table keeps every column; the newest version of each team row wins.
    """
    table = table or work_path(spark, "keyed_team_games")
    upsert_batches(spark, match_rows(spark, root), table, batches)
    return read_keyed(spark, table).select(*UPSERT_COLUMNS)


def nightly_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land new export rows, refresh curated and training tables, retrain if inputs changed, rescore requests.

    Returns one row per step with the number of rows it produced.
    """
    from draftlens.plans.curation import curate_team_games
    from draftlens.plans.features import build_training_table
    from draftlens.plans.scoring import predictions, saved_bundle

    out = out or work_path(spark, "nightly_refresh")
    landed = upsert_team_games(spark, root, f"{out}/keyed_team_games")
    team = major_team_games(spark.read.parquet(f"{out}/keyed_team_games"))
    curated = curate_team_games(spark, root, f"{out}/curated", team)
    training = build_training_table(spark, root, f"{out}/training", spark.read.parquet(f"{out}/curated/table"))
    bundle = saved_bundle(spark, root)
    preds, rejected = predictions(bundle, match_requests(spark, root))
    preds.write.mode("errorifexists").parquet(f"{out}/predictions")
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected")
    steps = [
        ("landed_team_rows", landed.count()),
        ("curated_team_games", curated.count()),
        ("training_rows", training.count()),
        ("scored_sides", spark.read.parquet(f"{out}/predictions").count()),
        ("rejections", spark.read.parquet(f"{out}/rejected").count()),
    ]
    return spark.createDataFrame(steps, "step string, rows long").withColumn("model", F.lit(bundle.fitted.family))
