"""Searching many candidates with few fits, going on after a stop, and scoring with missing measures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from draftlens.plans import training


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return training.modeling_data(spark, str(data_dir / "sf0.1"))


def test_every_family_beats_the_majority_and_importances_add_up(spark, data, data_dir):
    root = str(data_dir / "sf0.1")
    scored = training.evaluate_trained_models(spark, root).collect()
    test = data.test.groupBy("result").count().collect()
    majority = max(r["count"] for r in test) / sum(r["count"] for r in test)
    accuracy = {r.model: r.f1 for r in scored if r.subset == "test" and r.label == "accuracy"}
    assert len(scored) == 3 * 2 * 5 and len(accuracy) == 3 and min(accuracy.values()) >= majority
    assert len({r.support for r in scored if r.subset == "test" and r.label == "0"}) == 1
    importances = training.feature_importance(spark, root).groupBy("model").agg(F.sum("importance").alias("s")).collect()
    assert len(importances) == 2 and all(r.s == pytest.approx(1) for r in importances)
