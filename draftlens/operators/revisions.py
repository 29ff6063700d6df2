"""What changed when a game was sent again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.sources.tables import TEAM_KEY, latest_versions


def value_changes(raw: DataFrame, keys: Sequence[str] = TEAM_KEY, version: str = "ingested_at") -> DataFrame:
    """One row per version and column whose value differs from the version just before.

    Only rows that were sent again are compared; a narrow aggregate finds them first. Identical repeats of a version
    are combined before the shuffle.
    """
    columns = [c for c in raw.columns if c not in (*keys, version)]
    texts = {c for c, kind in raw.dtypes if kind == "string"}
    resent = raw.groupBy(*keys).agg(F.min(version).alias("first"), F.max(version).alias("last")).where("first < last")
    versions = latest_versions(raw.join(resent.select(*keys), list(keys), "left_semi"), (*keys, version), version)
    values = F.struct(*columns)
    compared = versions.select(*keys, version, values.alias("new"), F.lag(values).over(
        Window.partitionBy(*keys).orderBy(version)).alias("old")).where("old IS NOT NULL")

    def change(c: str) -> Column:
        old, new = F.col("old")[c], F.col("new")[c]
        text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
        shown = (old, new, number, number) if c in texts else (text, text, old.cast("double"), new.cast("double"))
        names = ("old_text", "new_text", "old_number", "new_number")
        return F.when(~old.eqNullSafe(new), F.struct(F.lit(c).alias("column_name"), *map(Column.alias, shown, names)))

    changes = F.filter(F.array(*map(change, columns)), lambda x: x.isNotNull())
    return compared.select(*keys, version, F.inline(changes))
