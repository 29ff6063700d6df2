"""The continuously running export stream picks up files that land after it starts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from draftlens.plans import form
from draftlens.session import work_path
from draftlens.sources.tables import match_rows
from draftlens.streaming import jobs

SCHEMA = ("gameid string, participantid int, position string, league string, teamname string, side string, "
          "date string, result int, ingested_at timestamp_ntz, pick1 string, pick2 string, pick3 string, "
          "pick4 string, pick5 string, kills double")


def rows(day: int, kills: float):
    # made-up team rows of one game, resent on a later day with other kills
    t = dt.datetime(2024, 6, day)
    return [("g1", 100, "team", "LCK", "Alpha", "Blue", "2024-05-01 10:00:00", 1, t, "Ahri", "Zed", "Lux", "Vi",
             "Jax", kills),
            ("g1", 200, "team", "LCK", "Beta", "Red", "2024-05-01 10:00:00", 0, t, "Ahri", "Ornn", "Lee", "Kai",
             "Nami", kills)]


def test_continuous_stream_applies_resends(spark):
    landing, state_dir = work_path(spark, "landing-live"), work_path(spark, "stream-live")
    spark.createDataFrame(rows(1, 3.0), SCHEMA).write.mode("append").parquet(landing)
    schema = spark.read.parquet(landing).schema
    state, query = jobs.start_export_stream(spark, landing, state_dir, schema, interval="1 second")
    try:
        query.processAllAvailable()
        spark.createDataFrame(rows(9, 7.0), SCHEMA).write.mode("append").parquet(landing)
        query.processAllAvailable()
    finally:
        query.stop()
    games = {(r.gameid, r.participantid): r.kills for r in jobs.streamed_team_games(spark, state).collect()}
    assert games == {("g1", 100): 7.0, ("g1", 200): 7.0}
    stats = {(r.teamname, r.champion): r.games for r in jobs.streamed_team_champion_stats(spark, state).collect()}
    assert stats[("Alpha", "Ahri")] == 1 and stats[("Beta", "Ahri")] == 1 and len(stats) == 10


def test_recent_form_follows_resent_games(spark, data_dir):
    """A game that leaves the league and a newest game that gets an older date change the form as in a batch run."""
    raw = match_rows(spark, str(data_dir / "sf0.01"))
    first = raw.where("league = 'LCK' AND position = 'team'")
    newest = first.groupBy("teamname").agg(F.max_by("gameid", "date").alias("gameid")).orderBy("teamname").limit(4)
    games = [r.gameid for r in newest.collect()]
    later = F.col("ingested_at") + F.expr("INTERVAL 900 DAYS")
    resent = first.where(F.col("gameid").isin(games)).withColumns({
        "league": F.when(F.col("gameid").isin(games[:2]), "EWC").otherwise(F.col("league")),
        "date": F.when(F.col("gameid").isin(games[2:]), "2023-01-01 00:00:00").otherwise(F.col("date")),
        "ingested_at": later})
    landing, root = work_path(spark, "landing-resent"), work_path(spark, "batch-resent")
    for part in (first, resent):
        part.coalesce(1).write.mode("append").parquet(landing)
    first.union(resent).write.parquet(f"{root}/match_rows.parquet")
    state = jobs.run_export_stream(spark, landing, work_path(spark, "stream-resent"), raw.schema)
    streamed = {r.teamname: r.kills for r in jobs.streamed_recent_form(spark, state).collect()}
    assert streamed == {r.teamname: r.kills for r in form.recent_form(spark, root).collect()}
    assert streamed != {r.teamname: r.kills for r in form.recent_form(spark, str(data_dir / "sf0.01")).collect()}


def test_only_replaced_rows_leave_the_stored_table(spark):
    """Rows without a newer version, or of leagues that no statistic counts, need not meet the updates."""
    def game(name: str, day: int, league: str = "LCK"):
        return [(name, *row[1:3], league, *row[4:]) for row in rows(day, float(day))]

    stored = spark.createDataFrame([*game("old", 1), *game("old", 2), *game("old", 2), *game("kept", 5), *game("other", 1),
                                    *game("minor", 1, "none")], SCHEMA)
    updates = spark.createDataFrame([*game("old", 3), *game("kept", 5), *game("new", 1), *game("minor", 2)], SCHEMA)
    new, replaced = jobs._changes(updates, stored, stored.columns)
    assert sorted((r.gameid, r.participantid) for r in new.collect()) == [
        (g, p) for g in ("minor", "new", "old") for p in (100, 200)]
    assert sorted((r.gameid, r.participantid, r.kills) for r in replaced.collect()) == [("old", 100, 2.0), ("old", 200, 2.0)]
