"""Recent form: each team's latest games, their means, date span, ratings and tiles.

A team's games are ordered newest first by date text (text order is time
order), then gameid, nulls last. ``row_number() <= n`` over that order is
planned as a window group limit, so each map task forwards at most ``n``
rows per team into the shuffle; a team with a huge history costs no more
shuffle than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.columns import team_rating_columns
from draftlens.functions.constants import RECENT_FORM_COLUMNS
from draftlens.sources.tables import latest_versions

RECENT_N = 10


def newest_first(team_col: str = "teamname") -> Window:
    return Window.partitionBy(team_col).orderBy(F.col("date").desc_nulls_last(), F.col("gameid").desc())


def recent_games(history: DataFrame, n: int = RECENT_N, keep: Sequence[str] | None = None) -> DataFrame:
    """A team's latest ``n`` games (all if fewer), rank 1 for the newest."""
    ranked = history.withColumn("rank", F.row_number().over(newest_first()).cast("int")).where(
        F.col("rank") <= n
    )
    if keep is None:
        return ranked.select("teamname", "gameid", "side", "rank")
    return ranked.select("teamname", "gameid", "side", "rank", *[c for c in keep if c not in
                                                                ("teamname", "gameid", "side", "rank")])


def recent_form(history: DataFrame, n: int = RECENT_N, columns: Sequence[str] = RECENT_FORM_COLUMNS,
                with_dates: bool = False) -> DataFrame:
    """Mean of each column over the team's latest ``n`` games, skipping nulls; 0 for an absent column."""
    present = [c for c in columns if c in history.columns]
    recent = recent_games(history, n, keep=[*present, "date"])
    aggs: list[Column] = [
        (F.avg(F.col(c).cast("double")) if c in present else F.lit(0.0)).alias(c) for c in columns
    ]
    if with_dates:
        aggs += date_range_aggs(n)
    return recent.groupBy("teamname").agg(*aggs)


def date_range_aggs(n: int = RECENT_N) -> list[Column]:
    used = F.count(F.lit(1))
    return [
        F.substring(F.max("date"), 1, 10).alias("newest_match"),
        F.substring(F.min("date"), 1, 10).alias("oldest_match"),
        used.alias("matches_used"),
        (used < F.lit(n)).alias("short_history"),
    ]


def recent_date_range(history: DataFrame, n: int = RECENT_N) -> DataFrame:
    """Newest and oldest dates (``yyyy-MM-dd``) and the number of recent games per team."""
    recent = recent_games(history, n, keep=["date"])
    return recent.groupBy("teamname").agg(*date_range_aggs(n))


def team_ratings(form: DataFrame) -> DataFrame:
    """Six 0-100 scores per team from recent-form means; null where an input is null."""
    return form.select("teamname", *team_rating_columns())


def team_scorecard(form: DataFrame) -> DataFrame:
    """Headline recent numbers rounded for display, half to even."""
    return form.select(
        "teamname",
        F.bround(100 * F.col("firstdragon"), 1).alias("first_dragon_pct"),
        F.bround(100 * F.col("firstherald"), 1).alias("first_herald_pct"),
        F.bround(100 * F.col("firsttower"), 1).alias("first_tower_pct"),
        F.bround(100 * F.col("firstblood"), 1).alias("first_blood_pct"),
        F.bround(F.col("earned_gpm"), 1).alias("earned_gpm"),
        F.bround(F.col("visionscore"), 1).alias("visionscore"),
        F.bround(F.col("golddiffat15"), 0).alias("golddiffat15"),
        F.bround(F.col("golddiffat20"), 0).alias("golddiffat20"),
    )


def time_bucket(date: str = "date") -> Column:
    """Calendar month of the date text; rows without a date go to a last bucket."""
    return F.coalesce(F.substring(F.col(date), 1, 7), F.lit("~"))


def oldest_first(*partition: str) -> Window:
    return Window.partitionBy(*partition).orderBy(
        F.col("date").asc_nulls_last(), F.col("gameid").asc(), F.col("side").asc()
    )


def leak_free_recent_form(history: DataFrame, columns: Sequence[str], n: int = RECENT_N) -> DataFrame:
    """Each row's mean of the team's previous ``n`` games, the row itself excluded.

    Rows are ordered oldest first by date (nulls last), then gameid. A team's
    history is cut into monthly buckets so no task holds a whole team: each
    row gets its global position from bucket offsets (a small table of
    teams x months), and the last ``n`` rows of every bucket are carried into
    the buckets that need them, so each bucket's sliding window sees exactly
    the ``n`` rows before each of its rows.
    """
    rows = history.select(
        "gameid", "side", "teamname", "date", *[F.col(c).cast("double").alias(c) for c in columns]
    ).withColumn("_b", time_bucket())
    rows = rows.withColumn("_local", F.row_number().over(oldest_first("teamname", "_b")))
    counts = rows.groupBy("teamname", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("teamname").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    placed = rows.join(offsets, ["teamname", "_b"]).withColumn("_pos", F.col("_offset") + F.col("_local"))
    tails = placed.where(F.col("_n") - F.col("_local") < n).alias("t")
    later = offsets.select(F.col("teamname").alias("_team"), F.col("_b").alias("_into"),
                           F.col("_offset").alias("_into_offset")).alias("o")
    carried = tails.join(
        later,
        (F.col("t.teamname") == F.col("o._team")) & (F.col("o._into") > F.col("t._b"))
        & (F.col("t._pos") > F.col("o._into_offset") - n),
    ).select(*[F.col(f"t.{c}") for c in ("gameid", "side", "teamname", "date", *columns, "_pos")],
             F.col("o._into").alias("_b"), F.lit(True).alias("_carried"))
    own = placed.select("gameid", "side", "teamname", "date", *columns, "_pos", "_b", F.lit(False).alias("_carried"))
    w = Window.partitionBy("teamname", "_b").orderBy("_pos").rowsBetween(-n, -1)
    out = own.unionByName(carried).select(
        "gameid", "side", "teamname", "_carried",
        F.count(F.lit(1)).over(w).cast("int").alias("games_used"),
        *[F.avg(c).over(w).alias(c) for c in columns],
    )
    return out.where(~F.col("_carried")).drop("_carried")


def team_lineups(history: DataFrame, raw: DataFrame, n: int = RECENT_N) -> DataFrame:
    """Each team's line-ups: games, wins, how many of the latest ``n`` games they played, and which is the current one.

    ``raw`` holds the player rows; only those of the history's games are brought to their newest version. A game whose
    players are not all known belongs to no line-up.
    """
    games = history.select("gameid", "side", "teamname", "date", "result")
    players = raw.where("position != 'team'").select("gameid", "participantid", "side", "playerid", "ingested_at")
    players = latest_versions(players.join(games.select("gameid").distinct(), "gameid", "left_semi"))
    lineups = players.groupBy("gameid", "side").agg(
        F.array_sort(F.collect_set("playerid")).alias("players"), F.count_if(F.col("playerid").isNull()).alias("unnamed"))
    latest = recent_games(games, n).withColumnRenamed("rank", "recent")
    rows = games.join(lineups.where("unnamed = 0"), ["gameid", "side"]).join(latest, ["gameid", "side", "teamname"], "left")
    records = rows.groupBy("teamname", "players").agg(
        F.count(F.lit(1)).alias("games"), F.sum("result").cast("long").alias("wins"), F.count("recent").alias("recent"),
        F.max(F.struct("date", "gameid", "side")).alias("newest"))
    current = F.col("newest") == F.max("newest").over(Window.partitionBy("teamname"))
    return records.select("teamname", "players", "games", "wins", "recent", current.alias("current"))
