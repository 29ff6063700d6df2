"""Null profiles, sizes, types and value shares of a table.

Every null statistic comes from one pass: each row is stacked into
``(column_name, is_null)`` pairs and summed per column name. Partial
aggregation keeps at most one row per column and map task, so a table of any
size shuffles a few hundred rows; the column list is joined back so columns
without nulls, and empty tables, still get their rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.functions.columns import any_null, is_draft_column, minute_marker


def quoted(name: str) -> str:
    """The name quoted for use in a column expression (names may hold spaces or dots)."""
    return f"`{name}`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_counts_long(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, missing_count, _rows)``: one row per column, zeros included."""
    columns = list(columns if columns is not None else df.columns)
    pairs = ", ".join(f"{_literal(c)}, cast({quoted(c)} is null as bigint)" for c in columns)
    stacked = df.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, _null)")
    counts = stacked.groupBy("column_name").agg(
        F.sum("_null").alias("missing_count"), F.count(F.lit(1)).alias("_rows")
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    return names.join(counts, "column_name", "left").select(
        "column_name",
        F.coalesce("missing_count", F.lit(0)).cast("bigint").alias("missing_count"),
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("_rows"),
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[int, dict[str, int]]:
    """(rows, nulls per column), collected: at most one small row per column reaches the driver."""
    rows = null_counts_long(df, columns).collect()
    total = max((r["_rows"] for r in rows), default=0)
    return total, {r["column_name"]: r["missing_count"] for r in rows}


def _percent(count: str, total: str) -> F.Column:
    return F.try_divide(F.lit(100.0) * F.col(count), F.col(total))


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null count and percent of rows per column; only columns with nulls, highest count first."""
    long = null_counts_long(df, columns)
    return (
        long.where(F.col("missing_count") > 0)
        .select("column_name", "missing_count", _percent("missing_count", "_rows").alias("missing_percent"))
        .orderBy(F.desc("missing_count"), "column_name")
    )


def missing_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Nulls left in chosen columns, keeping columns with none."""
    long = null_counts_long(df, columns)
    return long.select(
        "column_name", "missing_count", _percent("missing_count", "_rows").alias("missing_percent")
    ).orderBy(F.desc("missing_count"), "column_name")


def missing_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Total null cells, columns with nulls, and nulls as a percent of all cells."""
    columns = list(columns if columns is not None else df.columns)
    long = null_counts_long(df, columns)
    return long.agg(
        F.sum("missing_count").cast("bigint").alias("total_missing"),
        F.count_if(F.col("missing_count") > 0).alias("columns_with_missing"),
        F.try_divide(
            F.lit(100.0) * F.sum("missing_count"), F.max("_rows") * F.lit(len(columns))
        ).alias("missing_percent"),
    )


def sparse_column_plan(df: DataFrame, columns: Sequence[str] | None = None, threshold: float = 70.0) -> DataFrame:
    """Per column: null percent, and 'empty', 'sparse' (strictly above the threshold) or 'keep'."""
    long = null_counts_long(df, columns)
    pct = _percent("missing_count", "_rows")
    decision = (
        F.when(F.col("_rows") == 0, F.lit("keep"))
        .when(F.col("missing_count") == F.col("_rows"), F.lit("empty"))
        .when(pct > F.lit(threshold), F.lit("sparse"))
        .otherwise(F.lit("keep"))
    )
    return long.select("column_name", pct.alias("null_percent"), decision.alias("decision"))


def dataset_overview(df: DataFrame, column_count: int | None = None) -> DataFrame:
    """One row: number of rows and number of columns."""
    n_cols = len(df.columns) if column_count is None else column_count
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(n_cols).cast("bigint").alias("columns"))


def dtype_summary(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Each column with its Spark type name and how many columns share that type."""
    rows = [(name, field.dataType.simpleString()) for name, field in ((f.name, f) for f in df.schema.fields)]
    types = spark.createDataFrame(rows, "column_name string, data_type string")
    per_type = types.groupBy("data_type").agg(F.count(F.lit(1)).alias("type_columns"))
    return types.join(per_type, "data_type").select("column_name", "data_type", "type_columns")


def column_roles(spark: SparkSession, columns: Iterable[str]) -> DataFrame:
    """Per column name: minute of a time statistic (or null) and whether it is a draft column."""
    rows = [(c, minute_marker(c), is_draft_column(c)) for c in columns]
    return spark.createDataFrame(rows, "column_name string, minute int, is_draft boolean")


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Count per value with percent of non-null rows (2 decimals, half to even); nulls as a percent of all rows.

    The two totals are one aggregate row, read first; the counts are one grouped aggregate.
    """
    totals = df.agg(F.count(F.lit(1)).alias("all"), F.count(F.col(quoted(column))).alias("nonnull")).first()
    counts = df.groupBy(F.col(quoted(column)).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    share = F.when(
        F.col("value").isNull(), F.try_divide(F.lit(100.0) * F.col("count"), F.lit(totals["all"]))
    ).otherwise(F.try_divide(F.lit(100.0) * F.col("count"), F.lit(totals["nonnull"])))
    return counts.select(
        F.col("value").cast("string").alias("value"), "count", F.bround(share, 2).alias("percent")
    ).orderBy(F.desc("count"), "value")


def rows_with_nulls(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Rows holding a null in any of ``columns``, projected to ``keep``."""
    return df.where(any_null([quoted(c) for c in columns])).select(*keep)


def profile_tables(df: DataFrame, spark: SparkSession, source_columns: Sequence[str] | None = None,
                   source: DataFrame | None = None) -> dict[str, DataFrame]:
    """The three profile reports of a table as ``(report, item, value)`` frames.

    ``source`` gives the column list and types when ``df`` is a filtered view of it.
    """
    source = source if source is not None else df
    cols = list(source_columns if source_columns is not None else source.columns)
    missing = missing_profile(df, cols).select(
        F.lit("missing").alias("report"), F.col("column_name").alias("item"), F.col("missing_count").alias("value")
    )
    overview = dataset_overview(df, len(cols)).select(
        F.lit("overview").alias("report"),
        F.explode(F.array(
            F.struct(F.lit("rows").alias("item"), F.col("rows").alias("value")),
            F.struct(F.lit("columns").alias("item"), F.col("columns").alias("value")),
        )).alias("kv"),
    ).select("report", "kv.item", "kv.value")
    dtypes = dtype_summary(spark, source.select(*[quoted(c) for c in cols])).select(
        "data_type", "type_columns"
    ).distinct().select(
        F.lit("dtype").alias("report"), F.col("data_type").alias("item"), F.col("type_columns").alias("value")
    )
    return {"missing": missing, "overview": overview, "dtype": dtypes}
