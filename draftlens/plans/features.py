"""Feature jobs: the training table, the feature matrix, splits, folds, scaling, correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.functions.columns import any_null
from draftlens.functions.constants import (
    FEATURE_GROUPS,
    HISTORY_LEAGUE,
    METADATA_COLUMNS,
    MODEL_FEATURES,
    MODEL_MEASURES,
    PICK_COLUMNS,
    PICK_STAT_COLUMNS,
    PERFORMANCE_GROUPS,
    RAW_COLUMN_GROUPS,
)
from draftlens.operators import curate as cur
from draftlens.operators import drafts as dr
from draftlens.operators import drift
from draftlens.operators import features as ops
from draftlens.operators.profile import null_counts
from draftlens.plans.curation import curated_table
from draftlens.plans.drafts import lck_history
from draftlens.session import work_path
from draftlens.sources.tables import ROW_KEY, match_rows

TRAINING_COLUMNS = (
    "gameid", "side", "teamname", "date", "result", *PICK_COLUMNS, "gamelength", "multikills", *PICK_STAT_COLUMNS,
)


def feature_group_columns(spark: SparkSession, root: str) -> DataFrame:
    """The named feature groups and their columns in training order.

    Each measure is checked against the export's columns, so a renamed input
    column fails here rather than in training.
    """
    raw_cols = set(match_rows(spark, root).columns)
    derived = set(FEATURE_GROUPS["encoded_picks"]) | set(PICK_STAT_COLUMNS)
    missing = [c for g in PERFORMANCE_GROUPS for c in FEATURE_GROUPS[g] if c not in raw_cols and c not in derived]
    if missing:
        raise ValueError(f"feature columns absent from the export: {missing}")
    return ops.feature_group_table(spark)


def training_table(spark: SparkSession, root: str, league: str = HISTORY_LEAGUE, curated: DataFrame | None = None) -> DataFrame:
    """Curated games of one league with parsed dates, multikills, fills and per-pick team win rates.

    Metadata columns are dropped; the game key and every measure are kept. ``curated`` is the curated table if it is
    at hand already.
    """
    rows = (curated_table(spark, root) if curated is None else curated).where(F.col("league") == league)
    rows = cur.fill_constants(rows)
    rows = cur.parse_dates(rows)
    rows = cur.combine_multikills(rows)
    rows = rows.withColumn("gamelength", F.col("gamelength").cast("double"))
    rows = dr.attach_pick_stats(rows, dr.team_champion_stats(rows))
    keep_side = [c for c in METADATA_COLUMNS if c != "side"]
    return cur.drop_columns(rows, keep_side)


def build_training_table(spark: SparkSession, root: str, out: str | None = None, curated: DataFrame | None = None) -> DataFrame:
    """Write the training table with all feature measures and a count of rows with a null feature."""
    out = out or work_path(spark, "training_table")
    training_table(spark, root, curated=curated).write.mode("errorifexists").parquet(f"{out}/table")
    written = spark.read.parquet(f"{out}/table")
    measures = [c for c in MODEL_FEATURES if c in written.columns]
    written.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_null(measures)).alias("rows_with_null_feature"),
    ).write.mode("errorifexists").parquet(f"{out}/null_feature_report")
    return written.select(*TRAINING_COLUMNS)


def written_training_table(spark: SparkSession, root: str) -> DataFrame:
    """The full training table, written once and read back (cuts the lineage)."""
    out = work_path(spark, "training_table")
    build_training_table(spark, root, out)
    return spark.read.parquet(f"{out}/table")


def feature_matrix(spark: SparkSession, root: str, training: DataFrame | None = None) -> DataFrame:
    """The 55 model features and the label of every training row, in training order."""
    training = training if training is not None else written_training_table(spark, root)
    return ops.feature_matrix(training, dr.encode_picks(lck_history(spark, root)))


def stratified_split(spark: SparkSession, root: str, out: str | None = None, test_size: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Split history rows 80/20 within each result value; write train and test rows apart without the label."""
    out = out or work_path(spark, "stratified_split")
    rows = lck_history(spark, root)
    split = ops.stratified_split(rows, "result", test_size, seed)
    split.write.mode("errorifexists").parquet(f"{out}/assignment")
    written = spark.read.parquet(f"{out}/assignment")
    written.drop("result").write.mode("errorifexists").partitionBy("subset").parquet(f"{out}/features")
    return written.select("gameid", "side", "result", "subset")


def stratified_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five cross-validation folds of history rows, balanced within each result value."""
    return ops.stratified_folds(lck_history(spark, root), k, "result", seed).select("gameid", "side", "result", "fold")


def game_grouped_split(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Split history games, not rows, so both sides of a game share a subset."""
    return ops.game_grouped_split(lck_history(spark, root), test_size, seed).select("gameid", "side", "subset")


def standardize(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Scale the overall performance features by mean and deviation of the training rows only."""
    cols = list(FEATURE_GROUPS["overall_performance"])
    rows = lck_history(spark, root).select("gameid", "side", "result", *[F.col(c).cast("double") for c in cols])
    split = ops.stratified_split(rows, "result", 0.2, seed)
    params = ops.fit_standardizer(split.where(F.col("subset") == "train"), cols)
    return ops.apply_standardizer(split, params).select("gameid", "side", *cols)


def feature_correlation(spark: SparkSession, root: str, group: str = "economy") -> DataFrame:
    """Pearson correlations among a feature group and the result over history."""
    cols = [*FEATURE_GROUPS[group], "result"]
    return ops.feature_correlation(lck_history(spark, root), cols)


def correlate_training_features(spark: SparkSession, root: str, group: str | None = None) -> DataFrame:
    """Pearson correlations among the model features, or one group of them, and the result over all training rows."""
    if group in FEATURE_GROUPS:
        rows, cols = written_training_table(spark, root), FEATURE_GROUPS[group]
        rows = ops.encode_features(rows, dr.encode_picks(lck_history(spark, root)))
    else:
        rows, cols = feature_matrix(spark, root), MODEL_FEATURES
    return ops.feature_correlation(rows, [*cols, "result"])


def split_column_groups(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write history team games as one table per theme, and report how many values each column holds."""
    out = out or work_path(spark, "column_groups")
    lck_history(spark, root).select(*dict.fromkeys(c for cols in RAW_COLUMN_GROUPS.values() for c in cols)).write.mode(
        "errorifexists").parquet(f"{out}/all")
    rows = spark.read.parquet(f"{out}/all")
    for group, cols in RAW_COLUMN_GROUPS.items():
        rows.select(*dict.fromkeys([*ROW_KEY, *cols])).write.mode("errorifexists").parquet(f"{out}/{group}")
    total, nulls = null_counts(rows, rows.columns)
    filled = [(g, c, i, total - nulls.get(c, 0)) for g, cols in RAW_COLUMN_GROUPS.items() for i, c in enumerate(cols)]
    return spark.createDataFrame(filled, "group string, column_name string, position int, filled long")


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each month's games have moved from all earlier ones in each measure that the models use."""
    rows = written_training_table(spark, root).where("date IS NOT NULL")
    return drift.feature_drift(rows.select(F.date_format("date", "yyyy-MM").alias("month"), *MODEL_MEASURES), MODEL_MEASURES)
