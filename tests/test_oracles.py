"""Every job with checking SQL returns exactly what the SQL computes, on normal and on dirty data."""

from __future__ import annotations

import pytest

from draftlens.plans import curation, drafts, evaluation, features, form, profiling, refresh
from draftlens.plans.sql import load_oracles
from tests.oracle import assert_same, duck

MODULES = (profiling, curation, drafts, form, features, evaluation, refresh)
ORDERED = {"preview"}


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


ORACLES = load_oracles()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_checking_sql(spark, data_dir, name, folder):
    root = data_dir / folder
    con = duck(root)
    result = job(name)(spark, str(root))
    assert_same(result, con, ORACLES[name], ordered=name in ORDERED)
