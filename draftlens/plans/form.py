"""Recent-form jobs: latest games per team, their means, date span, ratings and tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftlens.functions.constants import FEATURE_GROUPS, RECENT_FORM_COLUMNS
from draftlens.operators import form as ops
from draftlens.operators.strength import fit_strengths, team_meetings
from draftlens.plans.drafts import history_with_pick_stats, lck_history
from draftlens.session import work_path
from draftlens.sources.tables import major_team_games, match_rows


def recent_games(spark: SparkSession, root: str, n: int = ops.RECENT_N) -> DataFrame:
    """Each team's ``n`` most recent history games, rank 1 newest."""
    return ops.recent_games(lck_history(spark, root), n)


def team_form(spark: SparkSession, root: str, n: int = ops.RECENT_N, with_dates: bool = False) -> DataFrame:
    return ops.recent_form(history_with_pick_stats(spark, root), n, RECENT_FORM_COLUMNS, with_dates=with_dates)


def recent_form(spark: SparkSession, root: str, n: int = ops.RECENT_N) -> DataFrame:
    """Each team's means over its ``n`` most recent history games."""
    return team_form(spark, root, n).select("teamname", *RECENT_FORM_COLUMNS)


def recent_date_range(spark: SparkSession, root: str, n: int = ops.RECENT_N) -> DataFrame:
    """Date span and count of the recent games behind each team's form."""
    return ops.recent_date_range(lck_history(spark, root), n)


def team_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Six 0-100 team scores from recent form."""
    return ops.team_ratings(recent_form(spark, root))


def team_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Headline recent numbers per team, rounded for display."""
    return ops.team_scorecard(recent_form(spark, root))


def leak_free_recent_form(spark: SparkSession, root: str, n: int = ops.RECENT_N) -> DataFrame:
    """Each history game's mean of the team's previous ``n`` games, never the game itself."""
    return ops.leak_free_recent_form(lck_history(spark, root), FEATURE_GROUPS["overall_performance"], n)


def team_lineups(spark: SparkSession, root: str) -> DataFrame:
    """Each team's line-ups with their records, and whether recent form comes from the current one."""
    return ops.team_lineups(lck_history(spark, root), match_rows(spark, root))


def team_strength(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All major-league teams on one scale; the Blue side's advantage is written to ``side_advantage`` under ``out``.

    The fit reads one row for each two teams that met, however many games they played.
    """
    out = out or work_path(spark, "team_strength")
    rated, advantage = fit_strengths(team_meetings(major_team_games(match_rows(spark, root))).toPandas())
    spark.createDataFrame([(advantage,)], "advantage double").write.mode("errorifexists").parquet(f"{out}/side_advantage")
    return spark.createDataFrame(rated, "teamname string, games long, wins long, expected_wins double, strength double")
