"""Past drafts that share champions with a requested one.

Drafts are looked up by sets of three to five champions. A set keeps only its ten newest drafts: whatever else holds the
set shares no more of it and is older, so it cannot be among a request's ten most similar ones through that set. A
popular set therefore costs a request no more than a rare one, and none is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.constants import PICK_COLUMNS

LEAST_SHARED = 3
SIMILAR_DRAFTS = 10


def champion_sets(picks: Column, least: int = LEAST_SHARED) -> Column:
    """All sets of ``least`` to five different champions among ``picks``, each in order of name."""
    names = F.array_sort(F.array_distinct(F.filter(picks, lambda c: c.isNotNull())))
    grown = F.aggregate(names, F.array(F.array()).cast("array<array<string>>"), lambda sets, name: F.concat(
        sets, F.transform(F.filter(sets, lambda s: F.size(s) < len(PICK_COLUMNS)), lambda s: F.concat(s, F.array(name)))))
    return F.filter(grown, lambda s: F.size(s) >= least)


def similar_drafts(requests: DataFrame, drafts: DataFrame, n: int = SIMILAR_DRAFTS) -> DataFrame:
    """Per request the ``n`` drafts that share most champions with it, at least three; newer ones first among equals."""
    newest = [F.col("date").desc_nulls_last(), F.col("gameid").desc(), F.col("side").asc()]
    past = ["gameid", "side", "teamname", "date", "result"]
    held = drafts.select(*past, F.array(*PICK_COLUMNS).alias("past_picks"))
    by_set = held.withColumn("champions", F.explode(champion_sets(F.col("past_picks")))).withColumn(
        "age", F.row_number().over(Window.partitionBy("champions").orderBy(*newest))).where(F.col("age") <= n)
    asked = requests.select("request_id", "picks", F.explode(champion_sets(F.col("picks"))).alias("champions"))
    shared = F.size(F.filter(F.array_intersect("picks", "past_picks"), lambda c: c.isNotNull()))
    # The largest common set of a pair names all that it shares; the pair's other sets repeat it.
    met = asked.join(by_set, "champions").where(F.size("champions") == shared).select(
        "request_id", *past, shared.alias("shared"))
    rank = F.row_number().over(Window.partitionBy("request_id").orderBy(F.desc("shared"), *newest))
    return met.withColumn("rank", rank).where(F.col("rank") <= n).select("request_id", "rank", *past[:4], "shared", "result")
