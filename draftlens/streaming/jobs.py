"""Structured Streaming upkeep of the curated team games and the views built on them.

Export files landing in a folder are read as a stream, one file per trigger,
in arrival order. ``foreachBatch`` keeps, under one state folder:

* ``team_games``: the keyed table of team rows, newest version per
  (gameid, participantid), to which a batch only adds files;
* ``deltas``: per batch, one dataset of signed counts: pick occurrences and
  wins per (team, champion) of history rows that arrived (+) or were replaced
  (-), and rows and nulls per column of major-league team games, so every
  statistic is a sum over batches.

Recent form is computed from the keyed games, since a resent game can move in or out of a team's last ten.

Late rows are never dropped: there is no watermark, and a row's place is
decided by its version (``ingested_at``) and date, not by arrival time.
Deltas of a batch are written once (the dataset's commit marker is the
guard) before the keyed table is merged; a replayed batch therefore neither recounts nor loses rows,
and the stream checkpoint lets a stopped job resume where it left off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from draftlens.functions.constants import HISTORY_LEAGUE, MAJOR_LEAGUES, RECENT_FORM_COLUMNS
from draftlens.operators import drafts as dr
from draftlens.operators import form as fm
from draftlens.operators.profile import null_counts_long
from draftlens.session import work_path
from draftlens.sources.tables import TEAM_KEY, latest_versions
from draftlens.streaming.keyed_table import merge_latest, path_exists, read_keyed, stored_table
from draftlens.streaming.slices import arrival_cuts, read_slice, write_slices


class ExportState:
    """Paths of the tables a stream of export files maintains."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.team_games = f"{self.root}/team_games"
        self.deltas = f"{self.root}/deltas"
        self.checkpoint = f"{self.root}/checkpoint"


def export_stream(spark: SparkSession, landing: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """Export files landing under ``landing`` as a stream, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def _signed_occurrences(rows: DataFrame, sign: int) -> DataFrame:
    occ = dr.pick_occurrences(rows, extra=("teamname", "result"))
    return occ.select("teamname", "champion", F.lit(sign).alias("s"), (F.lit(sign) * F.col("result")).alias("w"))


def _signed_nulls(rows: DataFrame, columns: Sequence[str], sign: int) -> DataFrame:
    """``(column_name, nulls, rows)`` of ``rows``, each count multiplied by ``sign``."""
    long = null_counts_long(rows, columns)
    return long.select("column_name", (F.col("missing_count") * sign).alias("nulls"),
                       (F.col("_rows") * sign).alias("rows"))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state: ExportState,
                  columns: Sequence[str]) -> None:
    """Apply one micro-batch of export rows to every maintained table; an empty batch changes nothing."""
    if batch.isEmpty():
        return
    # Everything below reads these rows, so wide rows are compared by version only once.
    updates = latest_versions(batch.where(F.col("position") == "team")).persist()
    try:
        _apply(spark, updates, batch_id, state, columns)
    finally:
        updates.unpersist()


def _changes(updates: DataFrame, stored: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The updates that are newer than what is stored, and the stored rows of counted leagues that they replace.

    Keys and versions alone decide, so wide rows travel only where they are replaced.
    """
    keys = list(TEAM_KEY)
    known = (stored.select(*keys, "ingested_at").join(updates.select(*keys, F.col("ingested_at").alias("_new")), keys)
             .groupBy(*keys, "_new").agg(F.max("ingested_at").alias("_stored")).where(F.col("_stored").isNotNull()))
    newer = F.coalesce(F.col("_new") > F.col("_stored"), F.lit(False))
    new = updates.join(known.where(~newer), keys, "left_anti")
    counted = stored.where(F.col("league").isin([HISTORY_LEAGUE, *MAJOR_LEAGUES]))
    replaced = counted.join(known.where(newer), keys).where(F.col("ingested_at") == F.col("_stored")).select(*columns)
    return new, latest_versions(replaced)


def _apply(spark: SparkSession, updates: DataFrame, batch_id: int, state: ExportState, columns: Sequence[str]) -> None:
    deltas_path = f"{state.deltas}/batch={batch_id}"
    if not path_exists(spark, f"{deltas_path}/_SUCCESS"):
        stored = stored_table(spark, state.team_games)
        new, replaced = (updates, None) if stored is None else _changes(updates, stored, columns)
        stats = _signed_occurrences(new.where(F.col("league") == HISTORY_LEAGUE), 1)
        nulls = _signed_nulls(new.where(F.col("league").isin(list(MAJOR_LEAGUES))), columns, 1)
        if replaced is not None:
            stats = stats.unionByName(_signed_occurrences(replaced.where(F.col("league") == HISTORY_LEAGUE), -1))
            nulls = nulls.unionByName(
                _signed_nulls(replaced.where(F.col("league").isin(list(MAJOR_LEAGUES))), columns, -1))
        stat_rows = stats.groupBy("teamname", "champion").agg(F.sum("s").alias("games"), F.sum("w").alias("wins"))
        null_rows = nulls.groupBy("column_name").agg(F.sum("nulls").alias("nulls"), F.sum("rows").alias("rows"))
        stat_rows.select(
            F.lit("stats").alias("kind"), "teamname", "champion", F.lit(None).cast("string").alias("column_name"),
            F.col("games").cast("bigint").alias("a"), F.col("wins").cast("bigint").alias("b"),
        ).unionByName(null_rows.select(
            F.lit("nulls").alias("kind"), F.lit(None).cast("string").alias("teamname"),
            F.lit(None).cast("string").alias("champion"), "column_name",
            F.col("nulls").cast("bigint").alias("a"), F.col("rows").cast("bigint").alias("b"),
        )).write.mode("overwrite").parquet(deltas_path)
    if not updates.isEmpty():
        updates.write.mode("append").parquet(state.team_games)


def _start(spark: SparkSession, landing: str, state: ExportState, schema: StructType, files_per_trigger: int,
           **trigger) -> StreamingQuery:
    columns = [f.name for f in schema.fields]
    stream = export_stream(spark, landing, schema, files_per_trigger)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(spark, df, bid, state, columns))
        .option("checkpointLocation", state.checkpoint)
        .trigger(**trigger)
        .start()
    )


def run_export_stream(spark: SparkSession, landing: str, state_root: str, schema: StructType,
                      files_per_trigger: int = 1) -> ExportState:
    """Process every export file landed so far, then stop; rerunning resumes from the checkpoint."""
    state = ExportState(state_root)
    _start(spark, landing, state, schema, files_per_trigger, availableNow=True).awaitTermination()
    return state


def start_export_stream(spark: SparkSession, landing: str, state_root: str, schema: StructType,
                        interval: str = "1 minute", files_per_trigger: int = 1) -> tuple[ExportState, StreamingQuery]:
    """Keep processing export files as they land, one micro-batch per ``interval``."""
    state = ExportState(state_root)
    return state, _start(spark, landing, state, schema, files_per_trigger, processingTime=interval)


def streamed_team_games(spark: SparkSession, state: ExportState, leagues=MAJOR_LEAGUES) -> DataFrame:
    return read_keyed(spark, state.team_games).where(F.col("league").isin(list(leagues)))


DELTA_SCHEMA = "kind string, teamname string, champion string, column_name string, a bigint, b bigint"


def _deltas(spark: SparkSession, state: ExportState, kind: str) -> DataFrame:
    """Deltas of one kind from every processed batch (none before the first batch)."""
    if not path_exists(spark, state.deltas):
        return spark.createDataFrame([], DELTA_SCHEMA)
    return spark.read.parquet(state.deltas).where(F.col("kind") == kind)


def streamed_team_champion_stats(spark: SparkSession, state: ExportState) -> DataFrame:
    """Sum of the per-batch deltas: games, wins and win rate per (team, champion)."""
    deltas = _deltas(spark, state, "stats")
    totals = deltas.groupBy("teamname", "champion").agg(
        F.sum("a").cast("bigint").alias("games"), F.sum("b").cast("bigint").alias("wins")
    ).where(F.col("games") > 0)
    return totals.withColumn("winrate", F.col("wins") / F.col("games"))


def streamed_missing_profile(spark: SparkSession, state: ExportState, columns: Sequence[str]) -> DataFrame:
    """Null counts per column of major-league team games from the summed deltas."""
    deltas = _deltas(spark, state, "nulls")
    totals = deltas.groupBy("column_name").agg(
        F.sum("a").cast("bigint").alias("missing_count"), F.sum("b").cast("bigint").alias("_rows")
    )
    return totals.where(F.col("missing_count") > 0).select(
        "column_name", "missing_count",
        F.try_divide(F.lit(100.0) * F.col("missing_count"), F.col("_rows")).alias("missing_percent"),
    )


def streamed_recent_form(spark: SparkSession, state: ExportState) -> DataFrame:
    """Recent-form means from the current history games, whatever was resent, and the current pick statistics."""
    recent = streamed_team_games(spark, state, (HISTORY_LEAGUE,))
    stats = streamed_team_champion_stats(spark, state)
    with_stats = dr.attach_pick_stats(recent, stats)
    return fm.recent_form(with_stats, fm.RECENT_N, RECENT_FORM_COLUMNS).select("teamname", *RECENT_FORM_COLUMNS)


def upsert_batches(spark: SparkSession, raw: DataFrame, table: str, batches: int = 8) -> list[str]:
    """Merge ``raw`` into the keyed table in ``batches`` slices of ``ingested_at``, oldest first.

    The team rows are cut into slices in one pass, so each merge reads its own slice only. A stopped run resumes by
    merging the remaining slices, and merging a slice again changes nothing.
    """
    teams = raw.where(F.col("position") == "team")
    cuts = arrival_cuts(teams, batches)
    path = work_path(spark, "arrived_team_rows")
    write_slices(teams, path, cuts)
    done = []
    for number, (lo, hi) in enumerate(zip([None, *cuts], [*cuts, None])):
        merge_latest(spark, table, read_slice(spark, path, number))
        done.append(f"{lo}..{hi}")
    return done
