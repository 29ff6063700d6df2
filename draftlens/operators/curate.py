"""Curation of the raw export into a clean table of team games.

Filters, constant and time-based fills, date parsing, multikills, draft
corrections, duplicate handling and row validation. All are lazy DataFrame
transformations except ``drop_empty_columns``, whose output schema depends on
the data and so needs one aggregate row first.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions.columns import (
    minute_columns,
    multikills,
    parse_date,
    time_fill,
    valid_date,
)
from draftlens.functions.constants import (
    CURATED_YEARS,
    DRAFT_COLUMNS,
    DROP_PRESETS,
    MULTIKILL_PARTS,
    REDUNDANT_COLUMNS,
    SPARSE_COLUMNS,
)
from draftlens.operators.profile import null_counts
from draftlens.sources.tables import latest_versions

DEFAULT_FILLS: Mapping[str, object] = {"split": "None", "void_grubs": 0.0, "opp_void_grubs": 0.0}


def filter_years(df: DataFrame, years: Iterable[int] = CURATED_YEARS) -> DataFrame:
    """Filter on the ``year`` column (a partition column of the curated table)."""
    return df.where(F.col("year").isin(list(years)))


def fill_constants(df: DataFrame, values: Mapping[str, object] = DEFAULT_FILLS) -> DataFrame:
    """Replace nulls with constants, per column; columns absent from ``df`` are skipped."""
    present = {k: v for k, v in values.items() if k in df.columns}
    return df.fillna(present) if present else df


def fill_time_stats(df: DataFrame) -> DataFrame:
    """Zero the minute statistics of complete games that ended before that minute."""
    cols = minute_columns(df.columns)
    return df.withColumns({name: time_fill(name, minute) for name, minute in cols})


def time_stats_long(df: DataFrame, keys: Sequence[str] = ("gameid", "side")) -> DataFrame:
    """``(keys..., column_name, value)`` of every minute statistic after the fill."""
    cols = [name for name, _ in minute_columns(df.columns)]
    filled = fill_time_stats(df.select(*keys, "gamelength", "datacompleteness", *cols))
    return filled.unpivot(list(keys), cols, "column_name", "value")


def parse_dates(df: DataFrame, column: str = "date", output: str | None = None) -> DataFrame:
    """Turn the date text into a timestamp without zone; a timestamp column is left as is."""
    output = output or column
    if dict(df.dtypes).get(column) in ("timestamp_ntz", "timestamp"):
        return df.withColumn(output, F.col(column).cast("timestamp_ntz"))
    return df.withColumn(output, parse_date(column))


def combine_multikills(df: DataFrame, parts: Sequence[str] = MULTIKILL_PARTS, drop: bool = True) -> DataFrame:
    out = df.withColumn("multikills", multikills(parts))
    return out.drop(*parts) if drop else out


def drop_columns(df: DataFrame, names: Iterable[str] | str) -> DataFrame:
    """Drop a list of columns or a named preset; names not in ``df`` are ignored explicitly."""
    names = DROP_PRESETS[names] if isinstance(names, str) else tuple(names)
    return df.drop(*[n for n in names if n in df.columns])


def empty_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """Columns that are entirely null; an empty table drops nothing.

    One small row per column reaches the driver; it decides the curated schema.
    """
    columns = list(columns if columns is not None else df.columns)
    rows, nulls = null_counts(df, columns)
    if not rows:
        return []
    return [c for c in columns if nulls[c] == rows]


def drop_empty_columns(df: DataFrame) -> DataFrame:
    return df.drop(*empty_columns(df))


def sparse_columns(df: DataFrame, threshold: float = 70.0, columns: Sequence[str] | None = None) -> list[str]:
    """Columns more than ``threshold`` percent null (strictly); an empty table has none.

    Decided from one aggregate row of null counts.
    """
    columns = list(columns if columns is not None else df.columns)
    rows, nulls = null_counts(df, columns)
    if not rows:
        return []
    return [c for c in columns if 100.0 * nulls[c] / rows > threshold]


def drop_sparse_columns(df: DataFrame, threshold: float = 70.0) -> DataFrame:
    return df.drop(*sparse_columns(df, threshold))


def latest_corrections(fixes: DataFrame, keys: Sequence[str] = ("gameid", "teamname")) -> DataFrame:
    """The correction with the highest ``fix_id`` per key."""
    return latest_versions(fixes, keys=keys, version="fix_id")


def apply_draft_corrections(df: DataFrame, fixes: DataFrame, keys: Sequence[str] = ("gameid", "teamname"),
                            columns: Sequence[str] = DRAFT_COLUMNS) -> DataFrame:
    """Overwrite all draft columns of matched rows with the latest correction, nulls included.

    Unmatched rows keep their values and gain ``corrected = false``; corrections
    matching no row are dropped by the left join. Catalyst broadcasts the
    corrections when their measured size allows, else it sort-merges.
    """
    patch = latest_corrections(fixes, keys).select(
        *keys, F.lit(True).alias("_matched"), *[F.col(c).alias(f"_fix_{c}") for c in columns]
    )
    joined = df.join(patch, list(keys), "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    replaced = {c: F.when(matched, F.col(f"_fix_{c}")).otherwise(F.col(c)) for c in columns}
    out = joined.withColumns(replaced).withColumn("corrected", matched)
    return out.drop("_matched", *[f"_fix_{c}" for c in columns]).select(*df.columns, "corrected")


def incomplete_drafts(df: DataFrame, columns: Sequence[str] = DRAFT_COLUMNS,
                      identity: Sequence[str] = ("gameid", "datacompleteness", "league", "date", "teamname",
                                                 "side", "result")) -> DataFrame:
    """Rows with a null in any draft column, with their identity, for people to look up."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond).select(*identity, *columns)


def curate(team: DataFrame, fixes: DataFrame, years: Iterable[int] = CURATED_YEARS,
           keep: Iterable[str] = ()) -> DataFrame:
    """Curated team games: year filter, empty/sparse/redundant columns dropped, fills, corrections.

    ``team`` holds the team games of the kept leagues. Text passes unchanged. Columns in ``keep`` stay even if they
    are empty, so later steps find them.
    """
    rows = filter_years(team, years)
    rows = rows.drop(*set(empty_columns(rows)).difference(keep))
    rows = drop_columns(rows, SPARSE_COLUMNS + REDUNDANT_COLUMNS)
    rows = fill_constants(rows, {"split": "None"})
    rows = fill_time_stats(rows)
    return apply_draft_corrections(rows, fixes).drop("corrected")


def dedupe_rows(raw: DataFrame, keys: Sequence[str] = ("gameid", "participantid", "ingested_at")) -> DataFrame:
    """Distinct rows of the export with ``copies``, the number of times each arrived.

    Rows equal in ``keys`` are identical. One copy per key is kept with
    ``row_number() = 1``, planned as a window group limit that keeps one row
    per key and map task before the shuffle; ``copies`` comes from a narrow
    count per key. A row repeated a huge number of times stays cheap in both.
    """
    copies = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    one = latest_versions(raw, keys=keys, version=keys[-1])
    return one.join(copies, list(keys)).select(*raw.columns, "copies")


def revised_games(raw: DataFrame) -> DataFrame:
    """Games sent more than once: versions, first and last arrival, league of the latest version."""
    return raw.groupBy("gameid").agg(
        F.count_distinct("ingested_at").alias("versions"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
        F.max_by("league", "ingested_at").alias("league"),
    ).where(F.col("versions") > 1).select("gameid", "league", "versions", "first_ingested", "last_ingested")


PLAYER_POSITIONS = ("top", "jng", "mid", "bot", "sup")


def row_rule_checks() -> list[tuple[str, F.Column]]:
    """(reason, passes) for each validation rule of a raw export row."""
    pos, side, pid = F.col("position"), F.col("side"), F.col("participantid")
    participant_ok = (
        (pid.between(1, 5) & (side == "Blue") & pos.isin(*PLAYER_POSITIONS))
        | (pid.between(6, 10) & (side == "Red") & pos.isin(*PLAYER_POSITIONS))
        | ((pid == 100) & (side == "Blue") & (pos == "team"))
        | ((pid == 200) & (side == "Red") & (pos == "team"))
    )
    return [
        ("bad_position", pos.isin(*PLAYER_POSITIONS, "team")),
        ("bad_side", side.isin("Blue", "Red")),
        ("bad_participant", participant_ok),
        ("bad_result", F.col("result").isin(0, 1)),
        ("bad_gamelength", F.col("gamelength") > 0),
        ("bad_date", valid_date("date")),
    ]


def failed_rules(raw: DataFrame) -> F.Column:
    """Array of the reasons a row breaks, empty when it passes every rule."""
    checks = row_rule_checks()
    return F.filter(
        F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)) for reason, ok in checks]),
        lambda r: r.isNotNull(),
    )


def rule_failures(raw: DataFrame, keys: Sequence[str] = ("gameid", "participantid", "ingested_at")) -> DataFrame:
    """One row per failing row and broken rule: the row key and the reason."""
    return (
        raw.select(*keys, failed_rules(raw).alias("_reasons"))
        .where(F.size("_reasons") > 0)
        .select(*keys, F.explode("_reasons").alias("reason"))
        .distinct()
    )


def quarantined_rows(raw: DataFrame, keys: Sequence[str] = ("gameid", "participantid", "ingested_at")) -> DataFrame:
    """Failing rows with all their columns and ``reasons``; identical repeats once."""
    return raw.withColumn("reasons", failed_rules(raw)).where(F.size("reasons") > 0).dropDuplicates(list(keys))


def passing_rows(raw: DataFrame) -> DataFrame:
    """Rows that break no rule, unchanged."""
    return raw.where(F.size(failed_rules(raw)) == 0)
