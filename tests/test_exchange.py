"""CSV exports come back as they were; the odd texts are made up for the test."""

from __future__ import annotations

import datetime as dt

from draftlens.plans import curation
from draftlens.session import work_path
from draftlens.sources.files import publish_csv, published_csv

SCHEMA = "id int, text string, x double, at timestamp_ntz, none string"
TEXTS = ["a,b", 'say "hi"', '"', '""', "back\\slash", '\\"', "ends with \\", "line\nbreak", "line\r\nbreak", "\r", "\n", " outer ",
         "\ttab\t", " ", "None", "NA", "null", "NaN", "14.10", "14.1", "K'Sante", "é", "#comment", "'", ",", "x", None, ""]


def test_every_kind_of_text_survives_and_a_new_export_replaces_the_old(spark):
    rows = [(i, t, 0.1 * 3 ** i, dt.datetime(2024, 1, 2, 3, 4, 5, i), None) for i, t in enumerate(TEXTS)]
    path, df = work_path(spark, "test_csv"), spark.createDataFrame(rows, SCHEMA)
    publish_csv(df.limit(3), path)
    publish_csv(df, path)
    back = published_csv(spark, path, df.schema)
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect())) == [(i, t or None, x, at, n) for i, t, x, at, n in rows]


def test_stopped_export_leaves_the_old_one(spark):
    path = work_path(spark, "test_csv")
    publish_csv(spark.createDataFrame([(1, "old")], "id int, text string"), path)
    spark.createDataFrame([("half written",)], "text string").write.text(f"{path}/stopped")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/stopped/_SUCCESS")
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, False)
    assert [r.text for r in published_csv(spark, path, "id int, text string").collect()] == ["old"]


def test_exported_team_games_equal_the_curated_ones(spark, data_dir):
    root = str(data_dir / "odd")
    exported = curation.export_team_games_csv(spark, root)
    curated = curation.curate_team_games(spark, root)
    columns = [c for c in exported.columns if c in curated.columns]
    assert len(exported.columns) == 29 and exported.select(*columns).schema == curated.select(*columns).schema
    left, right = (sorted(map(repr, df.select(*columns).replace("", None).collect())) for df in (exported, curated))
    assert left == right
