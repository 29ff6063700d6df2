"""Curation jobs: from the raw export to the curated table of major-league team games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftlens.functions.constants import DRAFT_COLUMNS, FORM_EARLY_OBJECTIVES, MODEL_MEASURES, MULTIKILL_PARTS
from draftlens.operators import curate as ops
from draftlens.operators.profile import missing_profile
from draftlens.operators.revisions import value_changes
from draftlens.session import work_path
from draftlens.sources.files import publish_csv, published_csv
from draftlens.sources.tables import draft_fixes, major_team_games, match_rows


def fill_constants(spark: SparkSession, root: str) -> DataFrame:
    """Split filled with 'None' and void grubs with 0 on major-league team games."""
    rows = ops.fill_constants(major_team_games(match_rows(spark, root)))
    return rows.select("gameid", "side", "split", "void_grubs", "opp_void_grubs")


def fill_time_stats(spark: SparkSession, root: str) -> DataFrame:
    """Minute statistics after the time-based zero fill, one row per game side and column."""
    return ops.time_stats_long(major_team_games(match_rows(spark, root)))


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    """Date text of major-league team games as timestamps without zone."""
    rows = major_team_games(match_rows(spark, root)).select("gameid", "side", "date")
    return ops.parse_dates(rows, "date", "date_ts").select("gameid", "side", "date_ts")


def combine_multikills(spark: SparkSession, root: str) -> DataFrame:
    """Multikills of each major-league team game."""
    rows = ops.combine_multikills(major_team_games(match_rows(spark, root)))
    return rows.select("gameid", "side", "multikills")


def export_incomplete_drafts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write major-league team games lacking a ban or pick to their own folder, for manual lookup.

    The folder is new for each run, so the corrections input is never overwritten.
    """
    out = out or work_path(spark, "incomplete_drafts")
    rows = ops.incomplete_drafts(major_team_games(match_rows(spark, root)))
    rows.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def apply_draft_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Major-league team games with the latest matching correction applied to all draft columns."""
    rows = major_team_games(match_rows(spark, root)).select("gameid", "side", "teamname", *DRAFT_COLUMNS)
    return ops.apply_draft_corrections(rows, draft_fixes(spark, root))


CURATED_COLUMNS = (
    "gameid", "datacompleteness", "league", "year", "split", "playoffs", "date", "game", "patch",
    "participantid", "side", "position", "teamname", "teamid", *DRAFT_COLUMNS, "gamelength", "result",
    "ingested_at",
)
#: What the curated table holds whatever its rows: identity, draft, and the measures that features are made of.
NEEDED_COLUMNS = (*CURATED_COLUMNS, *MODEL_MEASURES, *FORM_EARLY_OBJECTIVES, *MULTIKILL_PARTS)


def curated_table(spark: SparkSession, root: str, team: DataFrame | None = None) -> DataFrame:
    """The curated team games as a plan over a checkpoint of the kept team games.

    The empty-column check and the table itself both read that checkpoint,
    so the wide deduplication runs once. ``team`` holds the major leagues' team games if they are at hand already.
    """
    team = major_team_games(match_rows(spark, root)) if team is None else team
    kept = ops.filter_years(team).checkpoint(eager=True)
    return ops.curate(kept, draft_fixes(spark, root), keep=NEEDED_COLUMNS)


def curate_team_games(spark: SparkSession, root: str, out: str | None = None, team: DataFrame | None = None) -> DataFrame:
    """Write the curated table, partitioned by league and year, and its null report.

    Returns the identity, draft and result columns of the written table.
    """
    out = out or work_path(spark, "curated_team_games")
    curated = curated_table(spark, root, team)
    # Sorting within tasks (no shuffle) writes one file per league-year a task holds;
    # a league holding most games is spread over all tasks instead of one.
    curated.sortWithinPartitions("league", "year").write.mode("errorifexists").partitionBy("league", "year").parquet(
        f"{out}/table"
    )
    written = spark.read.parquet(f"{out}/table")
    missing_profile(written).write.mode("errorifexists").parquet(f"{out}/nulls_left")
    return written.select(*CURATED_COLUMNS)


def dedupe_raw_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the distinct rows of the export; return their keys with the number of copies."""
    out = out or work_path(spark, "distinct_rows")
    raw = match_rows(spark, root)
    distinct = ops.dedupe_rows(raw)
    distinct.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select(
        "gameid", "participantid", "ingested_at", "league", "side", "position", "copies"
    )


def revised_game_report(spark: SparkSession, root: str) -> DataFrame:
    """Games sent again later: number of versions and first and last arrival."""
    return ops.revised_games(match_rows(spark, root))


def validate_raw_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine export rows that break a basic rule; pass the others on unchanged.

    Writes ``quarantine`` (failing rows, with their reasons) and ``passed``
    under ``out``; returns one row per failing row and rule.
    """
    out = out or work_path(spark, "validated_rows")
    raw = match_rows(spark, root)
    failures = ops.rule_failures(raw)
    failures.write.mode("errorifexists").parquet(f"{out}/failures")
    ops.quarantined_rows(raw).write.mode("errorifexists").parquet(f"{out}/quarantine")
    ops.passing_rows(raw).write.mode("errorifexists").parquet(f"{out}/passed")
    failed = spark.read.parquet(f"{out}/failures")
    return failed


EXPORTED_COLUMNS = (*CURATED_COLUMNS[:-1], "kills", "earned_gpm", "ingested_at")


def export_team_games_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the curated team games as CSV, in place of any earlier export, and return them as read back."""
    curated = work_path(spark, "curated_team_games")
    curate_team_games(spark, root, curated)
    table = spark.read.parquet(f"{curated}/table")
    out = out or work_path(spark, "csv_export")
    publish_csv(table, out)
    return published_csv(spark, out, table.schema).select(*EXPORTED_COLUMNS)


def audit_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every value that changed when a game was sent again, to see why statistics moved."""
    return value_changes(match_rows(spark, root))
