"""Hand-worked cases and properties of the operators, on small tables built here (made up for the tests)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from draftlens.functions.columns import minute_marker
from draftlens.operators import curate, drafts, features, form
from draftlens.plans import features as feature_jobs
from draftlens.sources.tables import latest_versions

TEAM_COLS = ("gameid string, participantid int, side string, teamname string, league string, date string, "
             "result int, ingested_at timestamp_ntz, pick1 string, pick2 string, pick3 string, pick4 string, "
             "pick5 string")


def test_latest_version_wins_and_copies_count_once(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        ("g1", 100, "Blue", "A", "LCK", "2024-01-01 10:00:00", 1, t0, "x", "y", None, None, None),
        ("g1", 100, "Blue", "A", "LCK", "2024-01-01 10:00:00", 0, t1, "x", "z", None, None, None),
        ("g1", 100, "Blue", "A", "LCK", "2024-01-01 10:00:00", 0, t1, "x", "z", None, None, None),
        ("g1", 200, "Red", "B", "LCK", "2024-01-01 10:00:00", 1, t0, "q", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, TEAM_COLS)
    out = {(r.gameid, r.participantid): r for r in latest_versions(df).collect()}
    assert len(out) == 2
    assert out[("g1", 100)].result == 0 and out[("g1", 100)].pick2 == "z"


def test_corrections_overwrite_with_nulls_and_last_fix_wins(spark):
    games = spark.createDataFrame(
        [("g1", "Blue", "A", "b1", "b2", "b3", "b4", "b5", "p1", "p2", "p3", "p4", "p5"),
         ("g2", "Red", "B", "b1", None, "b3", "b4", "b5", None, None, None, None, None)],
        "gameid string, side string, teamname string, ban1 string, ban2 string, ban3 string, ban4 string, "
        "ban5 string, pick1 string, pick2 string, pick3 string, pick4 string, pick5 string")
    fixes = spark.createDataFrame(
        [(1, "g2", "B", "old", None, None, None, None, "a", "b", "c", "d", "e"),
         (2, "g2", "B", "b1", None, "b3", "b4", "b5", "K'Sante", "b", "c", "d", "e"),
         (3, "g9", "Z", "x", "x", "x", "x", "x", "x", "x", "x", "x", "x"),
         (4, "g1", "a", "lower-case team never matches", None, None, None, None, None, None, None, None, None)],
        "fix_id long, gameid string, teamname string, ban1 string, ban2 string, ban3 string, ban4 string, "
        "ban5 string, pick1 string, pick2 string, pick3 string, pick4 string, pick5 string")
    out = {r.gameid: r for r in curate.apply_draft_corrections(games, fixes).collect()}
    assert len(out) == 2
    assert not out["g1"].corrected and out["g1"].ban1 == "b1"
    assert out["g2"].corrected and out["g2"].pick1 == "K'Sante" and out["g2"].ban2 is None
    again = curate.apply_draft_corrections(curate.apply_draft_corrections(games, fixes).drop("corrected"), fixes)
    assert sorted(map(tuple, again.drop("corrected").collect())) == sorted(
        map(tuple, curate.apply_draft_corrections(games, fixes).drop("corrected").collect()))


def test_time_fill_rules_and_idempotence(spark):
    df = spark.createDataFrame(
        [("g1", 900, "complete", None, None), ("g2", 900, "partial", None, None), ("g3", 2000, "complete", None, 5.0)],
        "gameid string, gamelength int, datacompleteness string, goldat20 double, opp_csat25 double")
    once = curate.fill_time_stats(df)
    twice = curate.fill_time_stats(once)
    got = {r.gameid: (r.goldat20, r.opp_csat25) for r in once.collect()}
    assert got == {"g1": (0.0, 0.0), "g2": (None, None), "g3": (None, 5.0)}
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert minute_marker("golddiffat10") == 10 and minute_marker("kills") is None


def test_pick_statistics_count_repeats_twice_but_any_slot_once(spark):
    df = spark.createDataFrame(
        [("g1", "Blue", "A", 1, "Ahri", "Ahri", None, "Zed", "Lux"),
         ("g2", "Blue", "A", 0, "Zed", "Lux", "Ahri", "Jax", "Vi")],
        "gameid string, side string, teamname string, result int, pick1 string, pick2 string, pick3 string, "
        "pick4 string, pick5 string")
    stats = {(r.teamname, r.champion): (r.games, r.wins) for r in drafts.team_champion_stats(df).collect()}
    assert stats[("A", "Ahri")] == (3, 2)
    assert sum(g for g, _ in stats.values()) == 9
    grains = {(r.grain, r.slot, r.champion): r.games for r in drafts.champion_winrate_grains(df).collect()}
    assert grains[("team_all_pick", None, "Ahri")] == 2
    assert grains[("overall", 1, "Ahri")] == 1
    attached = drafts.attach_pick_stats(df, drafts.team_champion_stats(df))
    assert attached.count() == 2
    row = attached.where("gameid = 'g1'").first()
    assert row.count_pick3 == 0 and row.winrate_pick3 == 0.0 and row.count_pick1 == 3


def test_ratings_are_null_for_missing_inputs_and_clamped(spark):
    cols = ["kills", "assists", "deaths", "damagetochampions", "firstdragon", "firstherald", "firstbaron",
            "firsttower", "firsttothreetowers", "dragons", "barons", "earned_gpm", "visionscore", "golddiffat15",
            "firstblood", "csdiffat15", "golddiffat25", "gamelength"]
    full = {c: 1.0 for c in cols} | {"kills": 100.0, "earned_gpm": 10000.0, "gamelength": 1800.0}
    missing = dict(full) | {"deaths": None}
    df = spark.createDataFrame([("A", *[full[c] for c in cols]), ("B", *[missing[c] for c in cols])],
                               "teamname string, " + ", ".join(f"{c} double" for c in cols))
    out = {r.teamname: r for r in form.team_ratings(df).collect()}
    assert out["A"].combat == 100.0 and out["A"].economy == 100.0
    assert out["B"].combat is None and out["B"].economy == 100.0
    for r in out.values():
        for v in (r.objectives, r.vision, r.early, r.late):
            assert v is None or 0.0 <= v <= 100.0


def test_stratified_split_is_exact_and_repartition_proof(spark):
    rows = [(f"g{i:04d}", side, int(i % 3 == 0)) for i in range(137) for side in ("Blue", "Red")]
    df = spark.createDataFrame(rows, "gameid string, side string, result int")
    a = features.stratified_split(df)
    b = features.stratified_split(df.repartition(7))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    for label in (0, 1):
        k = df.where(F.col("result") == label).count()
        test = a.where((F.col("result") == label) & (F.col("subset") == "test")).count()
        assert test == math.floor(0.2 * k + 0.5)
    assert a.count() == df.count()


def test_folds_balanced_within_label(spark):
    rows = [(f"g{i:04d}", "Blue", int(i % 4 == 0)) for i in range(103)]
    folds = features.stratified_folds(spark.createDataFrame(rows, "gameid string, side string, result int"))
    sizes = folds.groupBy("result", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in sizes if r.result == label]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_game_split_keeps_both_sides_together(spark):
    rows = [(f"g{i:03d}", side) for i in range(41) for side in ("Blue", "Red")]
    out = features.game_grouped_split(spark.createDataFrame(rows, "gameid string, side string"))
    per_game = out.groupBy("gameid").agg(F.countDistinct("subset").alias("n"), F.first("subset").alias("s"))
    assert per_game.where("n > 1").count() == 0
    assert per_game.where("s = 'test'").count() == math.floor(0.2 * 41 + 0.5)


def test_standardize_uses_training_rows_only(spark, data_dir):
    out = feature_jobs.standardize(spark, str(data_dir / "sf0.01"))
    split = feature_jobs.stratified_split(spark, str(data_dir / "sf0.01"))
    train = out.join(split.where("subset = 'train'"), ["gameid", "side"])
    stats = train.agg(F.avg("kills").alias("m"), F.stddev_pop("kills").alias("s")).first()
    assert abs(stats["m"]) < 1e-9 and abs(stats["s"] - 1.0) < 1e-9


def test_recent_games_break_date_ties_by_gameid_and_put_null_dates_last(spark):
    rows = [("A", f"g{i}", "Blue", "2024-01-01 10:00:00" if i < 12 else None) for i in range(14)]
    df = spark.createDataFrame(rows, "teamname string, gameid string, side string, date string")
    ranked = {r["rank"]: r.gameid for r in form.recent_games(df, 10).collect()}
    assert len(ranked) == 10 and ranked[1] == "g9" and "g12" not in ranked.values()


def test_csv_round_trip_keeps_text_patch_and_nulls(spark, tmp_path):
    from draftlens.sources.files import csv_scan, csv_sink, snake_case

    # a made-up export with pandas-style index column, spaced names and NaN
    src = tmp_path / "export.csv"
    src.write_text(',gameid,team kpm,dragons (type unknown),patch,kills\n0,G1,0.5,NaN,14.10,3\n1,G2,,2.0,14.1,\n')
    df = csv_scan(spark, str(src))
    assert df.columns == ["gameid", "team_kpm", "dragons_type_unknown", "patch", "kills"]
    rows = {r.gameid: r for r in df.collect()}
    assert rows["G1"].patch == "14.10" and rows["G2"].patch == "14.1"
    assert rows["G1"].dragons_type_unknown is None and rows["G2"].team_kpm is None
    out = csv_sink(df, str(tmp_path / "out"))
    again = csv_scan(spark, out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, df.collect()))
    assert snake_case("earned gpm") == "earned_gpm"


def test_sparse_and_empty_columns(spark):
    df = spark.createDataFrame(
        [(1, None, None, 1.0), (2, None, 1.0, None), (3, None, None, 2.0), (4, None, None, 3.0)],
        "k int, empty double, sparse double, some double")
    assert curate.empty_columns(df) == ["empty"]
    assert curate.sparse_columns(df) == ["empty", "sparse"]
    assert curate.drop_sparse_columns(df).columns == ["k", "some"]
    assert curate.empty_columns(df.where("k > 10")) == []


def test_league_views_follow_the_newest_version(spark):
    import datetime as dt

    from draftlens.sources.tables import history, major_team_games, team_games

    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)
    cols = "gameid string, participantid int, position string, league string, teamname string, ingested_at timestamp_ntz"
    # made up: g1 was first filed under LCK, then resent under a minor league; g2 moved the other way
    rows = [("g1", 100, "team", "LCK", "A", t0), ("g1", 100, "team", "KVL", "A", t1),
            ("g2", 200, "team", "KVL", "B", t0), ("g2", 200, "team", "LCK", "B", t1),
            ("g3", 100, "team", "LCK", "C", t0), ("g3", 1, "top", "LCK", "C", t0)]
    raw = spark.createDataFrame(rows, cols)
    assert sorted(r.gameid for r in history(raw).collect()) == ["g2", "g3"]
    assert sorted(r.gameid for r in major_team_games(raw).collect()) == ["g2", "g3"]
    assert team_games(raw).count() == 3


def test_column_selection_helpers(spark):
    from draftlens.functions.columns import select_by_pattern
    from draftlens.functions.constants import MODEL_FEATURES

    names = ["gameid", "goldat10", "csdiffat25", "ban1", "pick5", "picks_total", "kills"]
    assert select_by_pattern(names, contains=("at10", "at15", "at20", "at25")) == ["goldat10", "csdiffat25"]
    assert select_by_pattern(names, prefixes=("ban", "pick")) == ["ban1", "pick5", "picks_total"]
    df = spark.createDataFrame([(1.0, 2.0, 1, "x", "y")], "kills double, deaths double, result int, teamkills string, url string")
    assert features.select_column_group(df, "overall_performance").columns == ["kills", "deaths", "result"]
    assert features.select_column_group(df, "no such group").columns == ["kills", "deaths", "result"]
    assert curate.drop_columns(df, "redundant").columns == ["kills", "deaths", "result", "url"]
    assert curate.drop_columns(df, ["url", "not_there"]).columns == ["kills", "deaths", "result", "teamkills"]
    assert len(MODEL_FEATURES) == 55 and len(set(MODEL_FEATURES)) == 55


def test_row_validation_rules(spark):
    import datetime as dt

    t = dt.datetime(2024, 5, 1)
    cols = ("gameid string, participantid int, ingested_at timestamp_ntz, position string, side string, result int, "
            "gamelength int, date string")
    # made-up export rows, each breaking the rules named in its comment
    rows = [
        ("ok", 100, t, "team", "Blue", 1, 1800, "2024-05-01 10:00:00"),          # passes
        ("d1", 1, t, "top", "Blue", 0, 1800, "2024-02-30 10:00:00"),             # no such calendar day
        ("d2", 2, t, "jng", "Blue", 0, 1800, "2024-05-01 10:00"),                # wrong shape
        ("d3", 3, t, "mid", "Blue", 0, 1800, None),                              # missing date
        ("p1", 7, t, "bot", "Blue", 1, 1800, "2024-05-01 10:00:00"),             # 6-10 must be Red
        ("p2", 100, t, "sup", "Blue", 1, 1800, "2024-05-01 10:00:00"),           # 100 must be the team row
        ("x1", 200, t, "Team", "red", 2, 0, "2024-05-01 10:00:00"),              # case matters; result; length
        ("x1", 200, t, "Team", "red", 2, 0, "2024-05-01 10:00:00"),              # identical repeat
    ]
    raw = spark.createDataFrame(rows, cols)
    got = {(r.gameid, r.reason) for r in curate.rule_failures(raw).collect()}
    assert got == {("d1", "bad_date"), ("d2", "bad_date"), ("d3", "bad_date"), ("p1", "bad_participant"),
                   ("p2", "bad_participant"), ("x1", "bad_position"), ("x1", "bad_side"), ("x1", "bad_participant"),
                   ("x1", "bad_result"), ("x1", "bad_gamelength")}
    assert curate.rule_failures(raw).count() == len(got)
    assert [r.gameid for r in curate.passing_rows(raw).collect()] == ["ok"]
    assert curate.quarantined_rows(raw).count() == 6
