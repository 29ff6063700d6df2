"""Revisions, calibration, drift and team strength against brute force and the laws that define them."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from draftlens.functions.constants import MODEL_MEASURES
from draftlens.operators.calibration import calibrated_probabilities
from draftlens.operators.drift import feature_drift
from draftlens.operators.names import repaired_names, repaired_requests
from draftlens.operators.revisions import value_changes
from draftlens.operators.similar_drafts import similar_drafts
from draftlens.operators.strength import fit_strengths, team_meetings
from draftlens.plans import curation, evaluation, features, form
from draftlens.session import work_path


def test_changes_lead_from_the_first_version_to_the_last(spark, data_dir):
    root = str(data_dir / "odd")
    raw = pd.read_parquet(f"{root}/match_rows.parquet").drop_duplicates(["gameid", "participantid", "ingested_at"])
    raw = raw.sort_values("ingested_at").astype(object).where(lambda d: d.notna(), None)
    changes = curation.audit_revisions(spark, root).orderBy("ingested_at").collect()
    key = ["gameid", "participantid"]
    first = {(r["gameid"], r["participantid"]): r for r in raw.drop_duplicates(key).to_dict("records")}
    last = {(r["gameid"], r["participantid"]): r for r in raw.drop_duplicates(key, keep="last").to_dict("records")}
    assert changes
    for c in changes:
        row = first[c.gameid, c.participantid]
        old, new = (c.old_text, c.new_text) if isinstance(c.old_text or c.new_text, str) else (c.old_number, c.new_number)
        assert row[c.column_name] == old != new
        row[c.column_name] = new
    for k, row in first.items():
        assert {c: v for c, v in row.items() if c != "ingested_at"} == {c: v for c, v in last[k].items() if c != "ingested_at"}


def test_changes_between_versions(spark):
    rows = [("g", 1, 1, "a", 1, None), ("g", 1, 2, "a", 2, None), ("g", 1, 2, "a", 2, None), ("g", 1, 3, None, 2, 0.5),
            ("h", 1, 1, "a", 1, 1.0), ("h", 1, 1, "a", 1, 1.0)]
    raw = spark.createDataFrame(rows, "gameid string, participantid int, ingested_at int, t string, i int, d double")
    assert sorted(map(tuple, value_changes(raw).collect()), key=str) == [
        ("g", 1, 2, "i", None, None, 1.0, 2.0), ("g", 1, 3, "d", None, None, None, 0.5), ("g", 1, 3, "t", "a", None, None, None)]
    assert value_changes(raw.limit(0)).count() == 0


def test_calibration_equals_the_min_max_formula(spark):
    draw = np.random.default_rng(1)
    rows = [(m, "s", float(p), int(draw.random() < p * q)) for m, q in (("a", 1.0), ("b", 0.3))
            for p in draw.integers(0, 40, 400) / 40] + [("falling", "s", p, int(p < 0.5)) for p in (0.1, 0.2, 0.6, 0.9)]
    got = calibrated_probabilities(spark.createDataFrame(rows, "model string, stage string, p_win double, result int"))
    got = got.toPandas().sort_values(["model", "p_win"])
    assert len(got) == len({r[:3] for r in rows})
    for _, part in got.groupby("model"):
        n, won = part["scored"].to_numpy(), part["wins"].to_numpy()
        for i, value in enumerate(part["calibrated"]):
            best = max(min(won[a:b].sum() / n[a:b].sum() for b in range(i + 1, len(n) + 1)) for a in range(i + 1))
            assert value == pytest.approx(best, abs=1e-12)


def test_calibration_of_stored_scores(spark, data_dir):
    got = evaluation.calibrate_win_probabilities(spark, str(data_dir / "sf0.01")).toPandas().sort_values("p_win")
    for _, part in got.groupby(["model", "stage"]):
        assert (part["calibrated"].diff().dropna() >= 0).all() and part["calibrated"].between(0, 1).all()
        assert (part["scored"] * part["calibrated"]).sum() == pytest.approx(part["wins"].sum())


def drift_by_hand(rows: pd.DataFrame, columns) -> dict:
    out = {}
    for month in sorted(rows["month"].unique()):
        for c in columns:
            new = np.sort(rows.loc[rows["month"] == month, c].dropna().to_numpy(dtype=float))
            old = np.sort(rows.loc[rows["month"] < month, c].dropna().to_numpy(dtype=float))
            at = np.concatenate([new, old])
            distance = None
            if len(new) and len(old):
                distance = np.abs(np.searchsorted(new, at, "right") / len(new) - np.searchsorted(old, at, "right") / len(old)).max()
            out[month, c] = (len(new), len(old), distance)
    return out


def test_drift_equals_a_comparison_of_all_values(spark, data_dir):
    small = pd.DataFrame({"month": ["1", "1", "2", "2", "3", "4"], "x": [1.0, 2.0, 1.0, 2.0, 5.0, None], "y": [None, None, 3.0, 4.0, 3.0, 9.0]})
    small_rows = spark.createDataFrame([tuple(None if pd.isna(v) else v for v in r) for r in small.to_numpy()], "month string, x double, y double")
    real = features.written_training_table(spark, str(data_dir / "sf0.01")).where("date IS NOT NULL").select(
        F.date_format("date", "yyyy-MM").alias("month"), *MODEL_MEASURES)
    for rows, table, columns in ((small_rows, small, ["x", "y"]), (real, real.toPandas(), list(MODEL_MEASURES))):
        expected = drift_by_hand(table, columns)
        got = {(r.month, r.feature): (r.new_values, r.old_values, r.drift) for r in feature_drift(rows, columns).collect()}
        assert got.keys() == expected.keys()
        for k, (new, old, drift) in expected.items():
            assert got[k][:2] == (new, old)
            assert got[k][2] == (drift if drift is None else pytest.approx(drift, abs=1e-12))


def test_strengths_keep_their_laws(spark, data_dir):
    root, out = str(data_dir / "sf0.01"), work_path(spark, "strength-test")
    rated = form.team_strength(spark, root, out).toPandas()
    assert np.allclose(rated["wins"] - rated["expected_wins"], rated["strength"], atol=1e-7)
    assert abs(rated["strength"].sum()) < 1e-7
    assert spark.read.parquet(f"{out}/side_advantage").count() == 1


def test_only_decided_games_between_two_teams_count(spark):
    rows = [("1", "Blue", "A", 1), ("1", "Red", "B", 0), ("2", "Blue", "A", 1), ("2", "Red", "A", 0), ("3", "Blue", "A", 1),
            ("4", "Blue", "A", 1), ("4", "Red", "B", 1), ("5", "Blue", "A", 1), ("5", "Blue", "B", 0)]
    games = spark.createDataFrame(rows, "gameid string, side string, teamname string, result int")
    assert [tuple(r) for r in team_meetings(games).collect()] == [("A", "B", 1, 1)]
    rated, advantage = fit_strengths(team_meetings(games).toPandas())
    # By symmetry all three values are equal: x = 1 / (1 + exp(3 x)).
    assert rated["strength"].tolist() == pytest.approx([advantage, -advantage])
    assert advantage == pytest.approx(1 / (1 + np.exp(3 * advantage)))
    empty, none = fit_strengths(team_meetings(games.limit(0)).toPandas())
    assert len(empty) == 0 and none == 0


def test_similar_drafts_of_odd_requests(spark):
    drafts = [(f"g{i:02}", "Blue", "T", None if i == 3 else f"2024-01-{i:02}", 1, "a", "b", "c", *last) for i, last in
              enumerate([("d", "e")] + [("x", "y")] * 12 + [(None, None)], 1)]
    past = spark.createDataFrame(drafts, "gameid string, side string, teamname string, date string, result int, "
                                 + ", ".join(f"pick{n} string" for n in range(1, 6)))
    requests = spark.createDataFrame([(1, ["e", "d", "c", "b", "a", "q"]), (2, ["a", "a", "b", None]), (3, []), (4, ["c", None, "b", "a"])],
                                     "request_id long, picks array<string>")
    got = [(r.request_id, r.gameid, r.shared) for r in similar_drafts(requests, past).orderBy("request_id", "rank").collect()]
    newest = [f"g{i:02}" for i in range(14, 4, -1)]
    assert got == [(1, "g01", 5)] + [(1, g, 3) for g in newest[:9]] + [(4, g, 3) for g in newest]


def test_names_are_repaired_once_and_only_if_clear(spark):
    known = spark.createDataFrame([("team", "Élan 7"), ("champion", "Kai'Sa"), ("champion", "Vi"), ("champion", "V.I"), ("champion", "?")],
                                  "kind string, name string")
    # Misspelt names made up for this test.
    requests = spark.createDataFrame([(1, 9, "Blue", "elan7", ["KAISA", None, "Vi", "vi", "!"]), (2, 9, "Red", "Kai'Sa", [])],
                                     "request_id long, match_id long, side string, teamname string, picks array<string>")
    fixed = repaired_requests(repaired_names(requests, known))
    expected = [(1, 9, "Blue", "Élan 7", ["Kai'Sa", None, "Vi", "vi", "!"], 2, 2), (2, 9, "Red", "Kai'Sa", [], 0, 1)]
    assert [tuple(r) for r in fixed.orderBy("request_id").collect()] == expected
    again = repaired_requests(repaired_names(fixed, known)).orderBy("request_id").collect()
    assert [tuple(r)[:5] for r in again] == [e[:5] for e in expected]
