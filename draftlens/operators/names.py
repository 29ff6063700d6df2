"""Repair of misspelt team and champion names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from draftlens.functions.constants import DRAFT_COLUMNS

UNKNOWN_TEAM = "unknown team"


def plain(name: str) -> str:
    """The letters and digits of a name in lower case, without accents."""
    parts = unicodedata.normalize("NFD", name).lower()
    return "".join(c for c in parts if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


@F.pandas_udf(StringType())
def plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain)


def known_names(raw: DataFrame) -> DataFrame:
    """kind (team or champion) and name of every team and champion in the export."""
    named = [F.struct(F.lit("team").alias("kind"), F.nullif("teamname", F.lit(UNKNOWN_TEAM)).alias("name"))]
    named += [F.struct(F.lit("champion").alias("kind"), F.col(c).alias("name")) for c in ("champion", *DRAFT_COLUMNS)]
    return raw.select(F.inline(F.array(*named))).where("name IS NOT NULL").distinct()


def repaired_names(requests: DataFrame, known: DataFrame) -> DataFrame:
    """Every name of every request by place (0: the team), with the known name that replaces it.

    An unknown name is replaced if exactly one known name of its kind differs from it only in case, accents, spaces and
    signs. Only distinct names are compared, so this costs little however many requests there are.
    """
    names = requests.select("request_id", "match_id", "side", F.posexplode(F.concat(F.array("teamname"), "picks")).alias(
        "place", "name")).withColumn("kind", F.when(F.col("place") == 0, "team").otherwise("champion"))
    spelt = known.withColumn("plain", plain_names("name")).where("plain != ''").groupBy("kind", "plain").agg(
        F.min("name").alias("known"), F.count(F.lit(1)).alias("n")).where("n = 1").drop("n")
    strange = names.where("name IS NOT NULL").select("kind", "name").distinct().join(known, ["kind", "name"], "left_anti")
    fixes = strange.withColumn("plain", plain_names("name")).join(spelt, ["kind", "plain"], "left").select(
        "kind", "name", F.col("known").alias("replacement"), F.col("known").isNull().alias("unresolved"))
    return names.join(fixes, ["kind", "name"], "left").select(
        "request_id", "match_id", "side", "place", "kind", "name", "replacement",
        F.coalesce("unresolved", F.lit(False)).alias("unresolved"))


def repaired_requests(names: DataFrame) -> DataFrame:
    """One row per request from ``repaired_names``, with the number of names replaced and of those left unresolved."""
    rows = names.groupBy("request_id", "match_id", "side").agg(
        F.array_sort(F.collect_list(F.struct("place", F.coalesce("replacement", "name").alias("name")))).alias("names"),
        F.count("replacement").cast("int").alias("repaired"), F.count_if("unresolved").cast("int").alias("unresolved"))
    return rows.select("request_id", "match_id", "side", F.col("names")[0]["name"].alias("teamname"),
                       F.slice("names.name", 2, F.size("names")).alias("picks"), "repaired", "unresolved")
