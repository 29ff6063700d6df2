"""Reading corpus tables and cutting lineage through written ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.session import work_path

#: Rows that one task writes where a table's size is known and its rows are narrow.
TASK_ROWS = 100_000
#: What a missing doc_id counts as.
NO_ID = -(2**63)


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def written(df: DataFrame, name: str, rows: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back.

    Later steps then read files instead of computing ``df`` again, also after an executor is lost. ``rows`` is about
    how many there will be: a table of few rows then becomes few files, however many partitions the session uses.
    """
    if rows is not None:
        df = df.coalesce(rows // TASK_ROWS + 1)
    spark = df.sparkSession
    path = work_path(spark, "llm", name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def document_key(docs: DataFrame) -> Column:
    """The doc_id as a number; a missing one comes before all others."""
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID))
