"""Approximate profiling jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from draftlens.plans import profiling
from tests.oracle import duck

TEAM_GAMES = """
WITH team_games AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY gameid, participantid ORDER BY ingested_at DESC) AS _rn
        FROM match_rows WHERE position = 'team'
    ) WHERE _rn = 1
)
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_quartiles_within_rank_error(spark, data_dir, folder):
    root = data_dir / folder
    con = duck(root)
    lengths = {}
    for league, g in con.sql(TEAM_GAMES + """
        SELECT league, gamelength FROM team_games
        WHERE league IN ('LCK', 'LPL', 'LEC', 'LCS', 'VCS', 'PCS', 'LLA', 'CBLOL', 'WLDs', 'EWC', 'MSI')
    """).fetchall():
        lengths.setdefault(league, []).append(g)
    got = {r.league: r for r in profiling.approx_gamelength_quantiles(spark, str(root)).collect()}
    assert set(got) == set(lengths)
    for league, values in lengths.items():
        values.sort()
        n = len(values)
        assert got[league].n == n
        for p, q in ((0.25, got[league].q25), (0.5, got[league].q50), (0.75, got[league].q75)):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, f"{q} is not a game length of {league}"
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_champions_within_five_percent(spark, data_dir, folder):
    root = data_dir / folder
    exact = dict(duck(root).sql(TEAM_GAMES + """
        SELECT teamname, count(DISTINCT c) FROM (
            SELECT teamname, unnest([pick1, pick2, pick3, pick4, pick5]) AS c FROM team_games
        ) GROUP BY teamname
    """).fetchall())
    got = {r.teamname: r.champions for r in profiling.approx_distinct_champions(spark, str(root)).collect()}
    assert set(got) == set(exact)
    for team, n in exact.items():
        assert abs(got[team] - n) <= 0.05 * n
