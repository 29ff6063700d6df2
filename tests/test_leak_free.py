"""Leak-free windows split by month equal a brute-force computation, also when months hold few games."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from draftlens.operators import drafts, form

CHAMPS = ["Ahri", "Zed", "Lux", "Vi", "Jax", "K'Sante", "Nami"]


def made_up_history(seed: int = 7):
    # invented games: two teams, 1-3 games a month over a year, some dates missing
    rng = random.Random(seed)
    rows, g = [], 0
    for team in ("Alpha", "Beta"):
        for month in range(1, 13):
            for _ in range(rng.randint(0, 3)):
                g += 1
                date = None if rng.random() < 0.08 else f"2024-{month:02d}-{rng.randint(1, 28):02d} 1{rng.randint(0, 9)}:00:00"
                picks = [rng.choice(CHAMPS + [None]) for _ in range(5)]
                rows.append((f"G{g:03d}", "Blue", team, date, rng.randint(0, 1), float(rng.randint(0, 30)), *picks))
    return rows


SCHEMA = ("gameid string, side string, teamname string, date string, result int, kills double, "
          "pick1 string, pick2 string, pick3 string, pick4 string, pick5 string")


def ordered(rows):
    return sorted(rows, key=lambda r: (r[3] is None, r[3] or "", r[0], r[1]))


def test_recent_form_matches_brute_force(spark):
    rows = made_up_history()
    got = {r.gameid: (r.games_used, r.kills) for r in
           form.leak_free_recent_form(spark.createDataFrame(rows, SCHEMA), ["kills"], 10).collect()}
    for team in ("Alpha", "Beta"):
        seq = ordered([r for r in rows if r[2] == team])
        for i, r in enumerate(seq):
            prev = seq[max(0, i - 10):i]
            kills = [p[5] for p in prev]
            expected = (len(prev), sum(kills) / len(kills) if kills else None)
            assert got[r[0]][0] == expected[0]
            assert got[r[0]][1] == pytest.approx(expected[1]) if expected[1] is not None else got[r[0]][1] is None


def test_pick_stats_match_brute_force(spark):
    rows = made_up_history(11)
    got = {r.gameid: r for r in drafts.leak_free_pick_stats(spark.createDataFrame(rows, SCHEMA)).collect()}
    for team in ("Alpha", "Beta"):
        seq = ordered([r for r in rows if r[2] == team])
        for i, r in enumerate(seq):
            for n in range(1, 6):
                champ = r[5 + n]
                games = sum(p[6:11].count(champ) for p in seq[:i]) if champ is not None else 0
                wins = sum(p[6:11].count(champ) * p[4] for p in seq[:i]) if champ is not None else 0
                assert got[r[0]][f"count_pick{n}"] == games
                assert got[r[0]][f"winrate_pick{n}"] == pytest.approx(wins / games if games else 0.0)
