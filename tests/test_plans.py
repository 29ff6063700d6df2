"""Physical plans stay JVM-side, push the team-row filter into the scan and never funnel the table into one task."""

from __future__ import annotations

import pytest

from draftlens.plans import drafts, form, features, profiling

JOBS = {
    "team_champion_stats": drafts.team_champion_stats,
    "attach_pick_stats": drafts.attach_pick_stats,
    "champion_winrate_grains": drafts.champion_winrate_grains,
    "leak_free_pick_stats": drafts.leak_free_pick_stats,
    "recent_form": form.recent_form,
    "leak_free_recent_form": form.leak_free_recent_form,
    "missing_profile": profiling.missing_profile,
    "feature_correlation": features.feature_correlation,
    "stratified_folds": features.stratified_folds,
}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, data_dir, name):
    df = JOBS[name](spark, str(data_dir / "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
    assert "EqualTo(position,team)" in plan
    assert "SinglePartition" not in plan
