"""Column-level rules: name roles, repairs, dates, multikills and team ratings.

Everything here builds built-in Spark expressions, so the rules run inside
whole-stage code generation and never through Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from draftlens.functions.constants import MINUTE_MARKERS, MULTIKILL_PARTS

DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def minute_marker(name: str, markers: Iterable[int] = MINUTE_MARKERS) -> int | None:
    """The first marker N (in the given order) such that the name contains ``at{N}``."""
    for n in markers:
        if f"at{n}" in name:
            return n
    return None


def is_draft_column(name: str) -> bool:
    return name.startswith("ban") or name.startswith("pick")


def minute_columns(columns: Iterable[str]) -> list[tuple[str, int]]:
    """(name, minute) of every time statistic among ``columns``, in column order."""
    out = []
    for c in columns:
        m = minute_marker(c)
        if m is not None:
            out.append((c, m))
    return out


def select_by_pattern(columns: Iterable[str], contains: Iterable[str] = (), prefixes: Iterable[str] = ()) -> list[str]:
    """Names that contain any of ``contains`` or start with any of ``prefixes``."""
    contains, prefixes = tuple(contains), tuple(prefixes)
    return [c for c in columns if any(s in c for s in contains) or any(c.startswith(p) for p in prefixes)]


def time_fill(name: str, minute: int) -> Column:
    """A null time statistic is 0 when the game ended before ``minute`` and the row is complete."""
    c = F.col(name)
    ended_before = F.col("gamelength") < F.lit(minute * 60)
    complete = F.col("datacompleteness") == F.lit("complete")
    return F.when(c.isNull() & ended_before & complete, F.lit(0.0)).otherwise(c.cast("double")).alias(name)


def parse_date(col: str | Column = "date") -> Column:
    """Date text ``yyyy-MM-dd HH:mm:ss`` as a timestamp without zone; a timestamp passes through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_timestamp_ntz(c, F.lit(DATE_FORMAT))


def valid_date(col: str | Column = "date") -> Column:
    """True when the text has the exact shape and names a real calendar time."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.try_to_timestamp(c, F.lit(DATE_FORMAT))
    return F.coalesce(c.rlike(DATE_PATTERN) & parsed.isNotNull(), F.lit(False))


def multikills(parts: Iterable[str] = MULTIKILL_PARTS) -> Column:
    """Unweighted sum of the multikill counts; null when any part is null."""
    return reduce(lambda a, b: a + b, [F.col(p) for p in parts]).alias("multikills")


def any_null(cols: Iterable[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def guarded(expr: Column, inputs: Iterable[str], low: float = 0.0, high: float = 100.0) -> Column:
    """Clamp ``expr`` to [low, high]; null when any input is null or the value is undefined."""
    inputs = list(inputs)
    clamped = F.least(F.greatest(expr, F.lit(low)), F.lit(high))
    return F.when(any_null(inputs) | expr.isNull(), F.lit(None).cast("double")).otherwise(clamped)


def team_rating_columns() -> list[Column]:
    """The six 0-100 team scores computed from recent-form means."""
    c = F.col
    combat = (10 * (3 * c("kills") + c("assists")) / F.greatest(F.lit(1.0), c("deaths")) + c("damagetochampions") / 1000) / 2
    objectives = (
        10 * c("firstdragon") + 15 * c("firstherald") + 30 * c("firstbaron") + 20 * c("firsttower")
        + 20 * c("firsttothreetowers") + 10 * (c("dragons") - 1) + 20 * c("barons") / 3
    )
    economy = 100 * c("earned_gpm") / 1500
    vision = 100 * c("visionscore") / 400
    early = 50 + 20 * c("golddiffat15") / 1000 + 5 * c("firstblood") + 15 * c("firsttower") + 3 * c("csdiffat15") / 10
    late = (
        50 + 25 * c("golddiffat25") / 5000 + 15 * c("barons") / 3 + 20 * c("earned_gpm") / 2000
        + 15 * F.try_divide(c("damagetochampions"), c("gamelength")) / 2000
    )
    return [
        guarded(combat, ["kills", "assists", "deaths", "damagetochampions"]).alias("combat"),
        guarded(objectives, ["firstdragon", "firstherald", "firstbaron", "firsttower", "firsttothreetowers",
                             "dragons", "barons"]).alias("objectives"),
        guarded(economy, ["earned_gpm"]).alias("economy"),
        guarded(vision, ["visionscore"]).alias("vision"),
        guarded(early, ["golddiffat15", "firstblood", "firsttower", "csdiffat15"]).alias("early"),
        guarded(late, ["golddiffat25", "barons", "earned_gpm", "damagetochampions", "gamelength"]).alias("late"),
    ]


def predicted_label(p: str | Column = "p_win", threshold: float = 0.5) -> Column:
    """1 when the win probability is above the threshold, else 0 (the threshold itself predicts 0)."""
    c = F.col(p) if isinstance(p, str) else p
    return F.when(c > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))
