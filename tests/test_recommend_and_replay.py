"""Last-pick recommendations against a plain loop, and a replay that never looks ahead."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from draftlens.functions.constants import MODEL_FEATURES, MODEL_MEASURES, PICK_SLOTS
from draftlens.operators import recommend as rc
from draftlens.plans import backtest, features
from draftlens.session import work_path

KNOWN = {n: [f"{c}{n}" for c in "abc"] + ["x", "y", "Z"] for n in PICK_SLOTS}


@pytest.fixture(scope="module")
def vocabulary(spark):
    rows = [(n, c, i) for n, cs in KNOWN.items() for i, c in enumerate(cs)]
    return spark.createDataFrame(rows, "slot int, champion string, code int")


def test_drafts_and_ranks_equal_a_loop(spark, vocabulary):
    requests = [
        (1, 10, "Blue", "T", ["a1", "a2", "x", "a4", "a5"]), (2, 10, "Red", "T", ["b1", "y", "b3", "b4", "b5"]),
        (3, 11, "Blue", "T", ["a1", "a2", "a3", "a4", None]), (4, 11, "Blue", "T", ["a1", "a2", "a3", "a4", "unseen"]),
        (5, 12, "Blue", "T", ["a1", "a2", "a3", "a4"]), (6, 13, "Blue", "T", ["a1", "unseen", "a3", "a4", "a5"]),
        (7, 14, "Red", "T", ["x", "y", "Z", "a4", "x"]), (8, 15, "Red", "T", [None, "y", "Z", "a4", "x"]),
    ]
    schema = "request_id long, match_id long, side string, teamname string, picks array<string>"
    drafts = rc.last_pick_drafts(spark.createDataFrame(requests, schema), vocabulary)
    # A made-up chance to win, with ties.
    scored = drafts.withColumn("p_win", F.pmod(F.ascii("pick5") + F.col("request_id"), F.lit(3)) / 4)
    got = sorted((r.request_id, r.rank, r.champion, r.p_win, r.requested_p_win) for r in rc.best_last_picks(scored).collect())
    expected = []
    for i, match, _, _, picks in requests:
        if len(picks) != 5 or any(p not in KNOWN[n] for n, p in enumerate(picks[:4], 1)):
            continue
        taken = set(picks[:4]) | {p for j, m, _, _, other in requests if m == match and j != i for p in other}
        chance = {c: (ord(c[0]) + i) % 3 / 4 for c in KNOWN[5]}
        best = sorted((c for c in KNOWN[5] if c not in taken), key=lambda c: (-chance[c], c))[:3]
        expected += [(i, r, c, chance[c], chance.get(picks[4])) for r, c in enumerate(best, 1)]
    assert got == sorted(expected)


def test_teams_are_sent_to_the_drafts_and_not_the_other_way(spark, vocabulary):
    """A request becomes a draft for each champion, which does not show in the size that Spark expects."""
    requests = [(i, i, "Blue", "T", ["a1", "a2", "a3", "a4", "a5"]) for i in range(50)]
    drafts = rc.last_pick_drafts(spark.createDataFrame(
        requests, "request_id long, match_id long, side string, teamname string, picks array<string>"), vocabulary)
    # More teams than requests, made up for the test.
    form = spark.createDataFrame([("T" if i == 0 else f"T{i}",) for i in range(1000)], "teamname string").select(
        "teamname", *[F.rand(1).alias(m) for m in MODEL_MEASURES])
    means = spark.createDataFrame([("T", 5, "a5", 0.5, 3.0)], "teamname string, slot int, champion string, winrate double, count double")
    rows = rc.draft_features(drafts, vocabulary, means, form)
    assert rows.count() == drafts.count() > 50
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan


def test_later_games_change_no_earlier_prediction(spark):
    draw = [F.rand(i).alias(f) for i, f in enumerate(MODEL_FEATURES)]
    rows = spark.range(120).select(
        F.concat(F.lit("g"), F.col("id").cast("string")).alias("gameid"), F.lit("Blue").alias("side"), F.lit("T").alias("teamname"),
        F.format_string("2024-%02d", (F.col("id") % 4 + 1).cast("int")).alias("month"), (F.col("id") % 3 % 2).cast("int").alias("result"), *draw)
    path = work_path(spark, "test_replay")
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    changed = rows.withColumn("result", F.when(F.col("month") == "2024-03", 1 - F.col("result")).otherwise(F.col("result")))
    params = {"numTrees": 5, "maxDepth": 3, "seed": 1}
    first, second = ({r.gameid: r for r in backtest.replay(spark, df, work_path(spark, "test_replay"), params).collect()}
                     for df in (rows, changed))
    assert len(first) == len(second) == 90 and {r.train_rows for r in first.values()} == {30, 60, 90}
    assert all(r.p_win == first[g].p_win for g, r in second.items() if r.month < "2024-04")
    assert any(r.p_win != first[g].p_win for g, r in second.items() if r.month == "2024-04")


def test_correlations_and_column_groups(spark, data_dir):
    root = str(data_dir / "sf0.01")
    matrix = features.feature_matrix(spark, root).select(*MODEL_FEATURES, "result").toPandas().astype(float)
    expected = matrix.corr(min_periods=2)
    rows = features.correlate_training_features(spark, root).collect()
    assert len(rows) == 56 * 56
    for r in rows:
        e = expected.loc[r.col_a, r.col_b]
        assert (r.r is None and e != e) or r.r == pytest.approx(e, abs=1e-8), r
    groups = features.split_column_groups(spark, root).collect()
    assert len(groups) == 80 and all(r.filled >= 0 for r in groups)
    assert {r.filled for r in groups if r.column_name == "gameid"} == {features.lck_history(spark, root).count()}
