"""Readers for the match tables and the views every job starts from.

``match_rows`` is the raw export: player and team rows mixed, with resent
versions of a game and identical repeats. Jobs never use it directly; they
start from ``team_games``: the team rows, one per (gameid, participantid),
the version with the latest ``ingested_at``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.functions.constants import HISTORY_LEAGUE, MAJOR_LEAGUES

TEAM_KEY = ("gameid", "participantid")
ROW_KEY = ("gameid", "side")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def match_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "match_rows")


def draft_fixes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "draft_fixes")


def match_requests(spark: SparkSession, root: str) -> DataFrame:
    """Proposed matches; rows repeated with the same ``request_id`` count once."""
    return read_table(spark, root, "match_requests").dropDuplicates(["request_id"])


def latest_versions(df: DataFrame, keys=TEAM_KEY, version: str = "ingested_at") -> DataFrame:
    """Keep the row with the greatest ``version`` per key.

    ``row_number() <= 1`` lets Spark place a partial group limit before the
    shuffle, so a key resent many times moves one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def team_games(raw: DataFrame) -> DataFrame:
    """Team rows of the export, the latest version of each (gameid, participantid)."""
    return latest_versions(raw.where(F.col("position") == "team"))


def in_leagues(leagues=MAJOR_LEAGUES) -> Column:
    return F.col("league").isin(list(leagues))


def team_games_in(raw: DataFrame, leagues) -> DataFrame:
    """Team games whose newest version belongs to one of ``leagues``.

    Only rows of those leagues are deduplicated (the league filter reaches the
    Parquet scan), and a row is kept only if it is also the key's newest
    version over all leagues, read from a narrow aggregate of
    (key, ingested_at). This equals filtering ``team_games`` by league,
    without shuffling the wide rows of other leagues.
    """
    team = raw.where(F.col("position") == "team")
    newest = team.groupBy(*TEAM_KEY).agg(F.max("ingested_at").alias("_newest"))
    chosen = latest_versions(team.where(in_leagues(leagues)))
    return chosen.join(newest, list(TEAM_KEY)).where(F.col("ingested_at") == F.col("_newest")).drop("_newest")


def major_team_games(raw: DataFrame, leagues=MAJOR_LEAGUES) -> DataFrame:
    """Team games of the major leagues (exact league codes)."""
    return team_games_in(raw, leagues)


def history(raw: DataFrame, league: str = HISTORY_LEAGUE) -> DataFrame:
    """Team games of the history league, the base of champion statistics and form."""
    return team_games_in(raw, [league])


def input_fingerprint(spark: SparkSession, root: str) -> str:
    """A key that changes when the input tables change (path, sizes and modification times)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [str(root)]
    for name in ("match_rows", "draft_fixes"):
        p = jvm.org.apache.hadoop.fs.Path(f"{str(root).rstrip('/')}/{name}.parquet")
        fs = p.getFileSystem(conf)
        summary = fs.getContentSummary(p)
        status = fs.getFileStatus(p)
        parts.append(f"{name}:{summary.getLength()}:{status.getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
