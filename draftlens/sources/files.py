"""CSV exchange with tools outside Spark: headed CSV in, headed CSV out.

Exported match files name columns with spaces and parentheses
(``team kpm``, ``dragons (type unknown)``) and may carry a blank-headed
row-index column. Reading normalizes names to snake_case, drops the index,
keeps ``patch`` as text (``14.10`` is not ``14.1``) and turns NaN into NULL.
Between the library's own stages tables are Parquet.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from draftlens.sources.folders import newest_folder

TEXT_COLUMNS = ("patch", "gameid", "teamid", "playerid")


def snake_case(name: str) -> str:
    """``team kpm`` -> ``team_kpm``; ``dragons (type unknown)`` -> ``dragons_type_unknown``."""
    out = re.sub(r"[^0-9A-Za-z]+", "_", name.strip()).strip("_")
    return out.lower() if out else name


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read headed CSV; with no schema, types are inferred except for known text columns."""
    reader = spark.read.option("header", True).option("escape", '"').option("nanValue", "NaN")
    if schema is None:
        inferred = reader.option("inferSchema", True).csv(path).schema
        schema = StructType([
            StructField(f.name, StringType() if snake_case(f.name) in TEXT_COLUMNS else f.dataType, True)
            for f in inferred.fields
        ])
    df = reader.schema(schema).csv(path)
    df = df.drop(*[c for c in df.columns if c in ("_c0", "")])
    renamed = df.toDF(*[snake_case(c) for c in df.columns])
    nan_cols = {f.name: F.when(F.isnan(f.name), None).otherwise(F.col(f.name))
                for f in renamed.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    return renamed.withColumns(nan_cols) if nan_cols else renamed


def csv_sink(df: DataFrame, path: str) -> str:
    """Write headed CSV to a new folder ``path`` (an existing folder is refused, never replaced)."""
    df.write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)
    return path


#: CSV that keeps spaces, quotes, backslashes and line breaks in text, and the microseconds of timestamps.
EXACT_CSV = {
    "header": True, "escape": '"', "quote": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def publish_csv(df: DataFrame, path: str) -> str:
    """Export ``df`` as a new version under ``path`` and return the version's folder.

    A version counts once it is complete, and from then on instead of the ones before. Readers thus find a whole export
    at any moment, and a stopped export changes nothing. Empty text is written as a missing value.
    """
    version = f"{path.rstrip('/')}/{uuid.uuid4().hex}"
    text = {f.name: F.nullif(F.col(f.name), F.lit("")) for f in df.schema.fields if isinstance(f.dataType, StringType)}
    df.withColumns(text).write.mode("errorifexists").options(**EXACT_CSV, quoteAll=False).csv(version)
    return version


def published_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest complete export under ``path``, with the types of ``schema``."""
    version = newest_folder(spark, path, "_SUCCESS")
    if version is None:
        raise FileNotFoundError(f"no complete export under {path}")
    return spark.read.schema(schema).options(**EXACT_CSV, enforceSchema=False).csv(version)
