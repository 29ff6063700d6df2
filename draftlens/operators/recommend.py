"""Recommending the last pick of a draft: every champion that may fill it is scored, and the best ones stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.constants import MODEL_FEATURES, MODEL_MEASURES, PICK_SLOTS, PICK_STAT_COLUMNS
from draftlens.operators.features import encode_features

LAST = len(PICK_SLOTS)


def with_picks(requests: DataFrame) -> DataFrame:
    return requests.withColumns({f"pick{n}": F.get("picks", F.lit(n - 1)) for n in PICK_SLOTS})


def draft_features(drafts: DataFrame, vocabulary: DataFrame, means: DataFrame, form: DataFrame) -> DataFrame:
    """``drafts`` (teamname, pick1..pick5) of teams in ``form``, with the 55 features of a proposed draft.

    A team's pick statistics are one map, bounded by slots and champions, so every draft takes a single join for them.
    There are far more drafts than teams, but Spark cannot tell, as each request becomes many drafts. So the teams' rows
    are marked as the ones to send around.
    """
    per_team = means.groupBy("teamname").agg(F.map_from_entries(F.collect_list(F.struct(
        F.struct("slot", "champion"), F.struct("winrate", "count")))).alias("_means"))
    measures = form.select("teamname", *MODEL_MEASURES)
    rows = encode_features(drafts, vocabulary).join(F.broadcast(measures), "teamname").join(
        F.broadcast(per_team), "teamname", "left")
    found = {n: F.col("_means")[F.struct(F.lit(n).alias("slot"), F.col(f"pick{n}").alias("champion"))] for n in PICK_SLOTS}
    stats = [F.coalesce(found[n][field], F.lit(0.0)) for field in ("winrate", "count") for n in PICK_SLOTS]
    rows = rows.withColumns(dict(zip(PICK_STAT_COLUMNS, stats, strict=True)))
    return rows.select(*drafts.columns, *MODEL_FEATURES)


def last_pick_drafts(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One draft for each champion that may be the last pick of a request, and the draft as requested.

    Requests count if they have five picks, the first four of them known in their slots. Candidates are the champions
    known in the last slot that neither the request nor another one of its match has picked. ``candidate`` and
    ``requested`` say what a draft is.
    """
    known = {n: [r.champion for r in vocabulary.where(F.col("slot") == n).select("champion").collect()] for n in PICK_SLOTS}
    picked = requests.select("match_id", F.col("request_id").alias("by"), "picks").groupBy("match_id").agg(
        F.collect_list(F.struct("by", "picks")).alias("rows"))
    others = F.flatten(F.transform(F.filter("rows", lambda r: r["by"] != F.col("request_id")), lambda r: r["picks"]))
    served = with_picks(requests.where(F.size("picks") == LAST))
    for n in PICK_SLOTS[:-1]:
        served = served.where(F.col(f"pick{n}").isin(known[n]))
    pool = F.array(*[F.lit(c) for c in sorted(known[LAST])]).cast("array<string>")
    taken = F.concat(F.slice("picks", 1, LAST - 1), F.coalesce(others, F.array().cast("array<string>")))
    free = F.array_except(pool, taken)
    requested = F.filter(F.array(f"pick{LAST}"), lambda c: F.array_contains(pool, c))
    served = served.join(picked, "match_id", "left").withColumns({"_free": free, "_last": F.col(f"pick{LAST}")})
    drafts = served.withColumn("champion", F.explode(F.array_union("_free", requested)))
    return drafts.select(
        "request_id", "match_id", "side", "teamname", *[f"pick{n}" for n in PICK_SLOTS[:-1]],
        F.col("champion").alias(f"pick{LAST}"), F.array_contains("_free", F.col("champion")).alias("candidate"),
        F.col("champion").eqNullSafe(F.col("_last")).alias("requested"))


def best_last_picks(scored: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` candidates of each request with the highest ``p_win``, and that of the draft as requested."""
    request = Window.partitionBy("request_id")
    asked = F.max(F.when(F.col("requested"), F.col("p_win"))).over(request)
    ranked = scored.withColumn("requested_p_win", asked).where("candidate").withColumn(
        "rank", F.row_number().over(request.orderBy(F.desc("p_win"), f"pick{LAST}")).cast("int"))
    return ranked.where(F.col("rank") <= n).select(
        "request_id", "match_id", "side", "teamname", "rank", F.col(f"pick{LAST}").alias("champion"), "p_win", "requested_p_win")
