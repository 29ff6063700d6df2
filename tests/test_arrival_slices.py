"""An export is cut into slices of arrival time in one pass, and merging the slices loses no row."""

from __future__ import annotations

import datetime as dt

from draftlens.session import work_path
from draftlens.streaming.slices import arrival_cuts, read_slice, write_slices


def made_up_rows(spark):
    # invented team rows, one a day, of ten games of which each is sent three times
    rows = [(f"g{i % 10}", 100, "team", i, dt.datetime(2024, 1, 1) + dt.timedelta(days=i)) for i in range(30)]
    return spark.createDataFrame(rows, "gameid string, participantid int, position string, kills int, ingested_at timestamp_ntz")


def test_slices_follow_arrival_and_hold_every_row(spark):
    rows, path = made_up_rows(spark), work_path(spark, "slices-test")
    cuts = arrival_cuts(rows, 3)
    write_slices(rows, path, cuts)
    slices = [sorted(r.kills for r in read_slice(spark, path, n).collect()) for n in range(len(cuts) + 1)]
    assert len(slices) == 3 and all(slices) and sum(slices, []) == list(range(30))
    assert read_slice(spark, path, 0).columns == rows.columns
