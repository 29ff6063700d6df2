"""Profiling jobs over the major-league team games of a match export.

Each job takes the Spark session and the folder holding the Parquet tables
and returns a DataFrame; jobs that persist reports also write them under the
shared checkpoint folder (or an explicit ``out``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.functions.constants import PLAYER_ONLY_COLUMNS, SPARSE_COLUMNS
from draftlens.operators import profile
from draftlens.operators import curate as cur
from draftlens.functions.columns import minute_columns
from draftlens.operators.drafts import pick_occurrences
from draftlens.session import work_path
from draftlens.sources.tables import history, major_team_games, match_rows, team_games


def major_league_team_rows(spark: SparkSession, root: str) -> DataFrame:
    """Team rows of the eleven major leagues, one per team game."""
    return major_team_games(match_rows(spark, root)).select("gameid", "side", "league", "teamname", "date", "result")


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count and percent per column of the major-league team games, highest first."""
    raw = match_rows(spark, root)
    return profile.missing_profile(major_team_games(raw), raw.columns)


def missing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total nulls, columns with nulls and the null share of all cells, in one row."""
    raw = match_rows(spark, root)
    return profile.missing_summary(major_team_games(raw), raw.columns)


def missing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Nulls left in every minute statistic after the time-based zero fill."""
    raw = match_rows(spark, root)
    cols = [c for c, _ in minute_columns(raw.columns)]
    return profile.missing_audit(cur.fill_time_stats(major_team_games(raw)), cols)


def value_distribution(spark: SparkSession, root: str, column: str = "split") -> DataFrame:
    """Share of each value of ``column`` among major-league team games."""
    return profile.value_distribution(major_team_games(match_rows(spark, root)), column)


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    """Number of major-league team games and number of export columns."""
    raw = match_rows(spark, root)
    return profile.dataset_overview(major_team_games(raw), len(raw.columns))


def dtype_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each export column with its Spark type and the count of columns of that type."""
    return profile.dtype_summary(spark, match_rows(spark, root))


def column_roles(spark: SparkSession, root: str) -> DataFrame:
    """Each export column's minute marker and whether it is a draft column."""
    return profile.column_roles(spark, match_rows(spark, root).columns)


def sparse_column_plan(spark: SparkSession, root: str, threshold: float = 70.0) -> DataFrame:
    """Keep, or drop as empty or sparse, each export column, measured on major-league team games."""
    raw = match_rows(spark, root)
    return profile.sparse_column_plan(major_team_games(raw), raw.columns, threshold)


def rows_with_nulls(spark: SparkSession, root: str) -> DataFrame:
    """History team games that still hold a null in a kept column."""
    raw = match_rows(spark, root)
    dropped = set(PLAYER_ONLY_COLUMNS) | set(SPARSE_COLUMNS)
    kept = [c for c in raw.columns if c not in dropped]
    return profile.rows_with_nulls(history(raw), kept, ["gameid", "side", "date", "teamname"])


def preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` history team games by (gameid, side) with their picks."""
    rows = history(match_rows(spark, root))
    return rows.orderBy("gameid", "side").limit(n).select(
        "gameid", "side", "date", "teamname", "pick1", "pick2", "pick3", "pick4", "pick5"
    )


def profile_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the null, size and type reports of major-league team games, each as its own dataset.

    Returns the three reports read back as one ``(report, item, value)`` table.
    """
    raw = match_rows(spark, root)
    out = out or work_path(spark, "profile_report")
    tables = profile.profile_tables(major_team_games(raw), spark, raw.columns, source=raw)
    for name, df in tables.items():
        df.coalesce(1).write.mode("errorifexists").parquet(f"{out}/{name}")
    parts = [spark.read.parquet(f"{out}/{name}") for name in tables]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def approx_gamelength_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of game length per league (rank error about 1/accuracy of the games)."""
    rows = major_team_games(match_rows(spark, root))
    q = F.percentile_approx("gamelength", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("league").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "league", "n",
        F.col("_q")[0].cast("int").alias("q25"),
        F.col("_q")[1].cast("int").alias("q50"),
        F.col("_q")[2].cast("int").alias("q75"),
    )


def approx_distinct_champions(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct champions each team has picked, over all leagues."""
    occ = pick_occurrences(team_games(match_rows(spark, root)), extra=("teamname",), keep_nulls=True)
    return occ.groupBy("teamname").agg(F.approx_count_distinct("champion", rsd).cast("bigint").alias("champions"))
