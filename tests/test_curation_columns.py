"""Columns that later steps need stay in the curated table even when they hold nothing."""

from pyspark.sql import functions as F

from draftlens.plans import curation
from draftlens.sources.tables import major_team_games, match_rows


def test_empty_needed_columns_stay(spark, data_dir):
    root = str(data_dir / "sf0.001")
    team = major_team_games(match_rows(spark, root)).withColumns(
        {"split": F.lit(None).cast("string"), "ban5": F.lit(None).cast("string")})
    rows = curation.curate_team_games(spark, root, team=team)
    assert tuple(rows.columns) == curation.CURATED_COLUMNS
    assert [r.split for r in rows.select("split").distinct().collect()] == ["None"]
