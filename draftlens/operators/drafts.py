"""Draft statistics: champion win rates per team and grain, pick codes, catalog.

A team game's picks are turned into a long table of occurrences
``(row key, teamname, result, slot, champion)`` once; every statistic is an
aggregate of it, so the big table shuffles only as map-side partial counts.
The resulting lookups are bounded by teams x champions x slots, whatever the
number of games, and joins back to game rows let Catalyst and AQE broadcast
them when their measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.constants import BAN_COLUMNS, PICK_COLUMNS, PICK_SLOTS
from draftlens.sources.tables import ROW_KEY, latest_versions

GRAINS = ("team", "overall", "team_all_pick", "overall_all_pick")


def picks_array(columns: Sequence[str] = PICK_COLUMNS) -> F.Column:
    return F.array(*[F.col(c) for c in columns])


def pick_occurrences(df: DataFrame, keys: Sequence[str] = ROW_KEY, extra: Sequence[str] = ("teamname", "result"),
                     keep_nulls: bool = False) -> DataFrame:
    """One row per pick of a team game: keys, ``extra``, ``slot`` (1-based) and ``champion``.

    ``first_in_row`` marks the first slot holding that champion in the row, so
    any-slot statistics can count a row once.
    """
    base = df.select(*keys, *[c for c in extra if c not in keys], picks_array().alias("_picks"))
    out = base.select(
        *keys, *[c for c in extra if c not in keys], "_picks",
        F.posexplode("_picks").alias("_pos", "champion"),
    ).select(
        *keys, *[c for c in extra if c not in keys],
        (F.col("_pos") + 1).cast("int").alias("slot"),
        "champion",
        (F.array_position("_picks", F.col("champion")) == F.col("_pos") + 1).alias("first_in_row"),
    )
    return out if keep_nulls else out.where(F.col("champion").isNotNull())


def team_champion_stats(history: DataFrame) -> DataFrame:
    """Games, wins and win rate per (teamname, champion) over all five slots; repeats count twice."""
    occ = pick_occurrences(history)
    return occ.groupBy("teamname", "champion").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("result").cast("bigint").alias("wins"),
    ).withColumn("winrate", F.col("wins") / F.col("games"))


def champion_winrate_grains(history: DataFrame) -> DataFrame:
    """Games and mean result at four grains, in one aggregate over grouping sets.

    Slot grains count every occurrence; any-slot grains count a row once.
    """
    occ = pick_occurrences(history).withColumn("_first", F.col("first_in_row").cast("int"))
    sets = [[F.col(c) for c in own] for own in (("teamname", "slot", "champion"), ("slot", "champion"),
                                                ("teamname", "champion"), ("champion",))]
    agg = occ.groupingSets(sets, "teamname", "slot", "champion").agg(
        F.grouping_id("teamname", "slot", "champion").alias("gid"),
        F.count(F.lit(1)).alias("slot_games"), F.sum("result").alias("slot_wins"),
        F.sum("_first").alias("any_games"), F.sum(F.col("_first") * F.col("result")).alias("any_wins"))
    # grouping_id bits, high to low: teamname, slot, champion (1 = aggregated away)
    grain = (
        F.when(F.col("gid") == 0, "team").when(F.col("gid") == 4, "overall")
        .when(F.col("gid") == 2, "team_all_pick").otherwise("overall_all_pick")
    )
    slot_grain = F.col("gid").isin(0, 4)
    games = F.when(slot_grain, F.col("slot_games")).otherwise(F.col("any_games")).cast("bigint")
    wins = F.when(slot_grain, F.col("slot_wins")).otherwise(F.col("any_wins"))
    return agg.select(
        grain.alias("grain"), "teamname", F.col("slot").cast("int").alias("slot"), "champion",
        games.alias("games"), (wins / games).alias("winrate"),
    )


def attach_pick_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add ``winrate_pickN`` and ``count_pickN`` from a (teamname, champion) lookup; 0 on a miss.

    The lookup is folded into one map per team (bounded by the champion pool),
    so the game rows take a single join, broadcast when small, and five map reads.
    """
    per_team = stats.groupBy("teamname").agg(
        F.map_from_entries(F.collect_list(F.struct("champion", F.struct("winrate", "games")))).alias("_stats")
    )
    joined = df.join(per_team, "teamname", "left")
    hit = {n: F.col("_stats")[F.col(f"pick{n}")] for n in PICK_SLOTS}
    return joined.withColumns(
        {f"winrate_pick{n}": F.coalesce(hit[n]["winrate"], F.lit(0.0)) for n in PICK_SLOTS}
        | {f"count_pick{n}": F.coalesce(hit[n]["games"], F.lit(0)).cast("bigint") for n in PICK_SLOTS}
    ).drop("_stats").select(*df.columns, *[f"winrate_pick{n}" for n in PICK_SLOTS],
                            *[f"count_pick{n}" for n in PICK_SLOTS])


def champion_catalog(history: DataFrame) -> DataFrame:
    """Distinct picked champions, bans excluded, sorted by code point."""
    return pick_occurrences(history, extra=()).select("champion").distinct().orderBy("champion")


def games_with_champion(history: DataFrame, champion: str, teamname: str | None = None,
                        slot: int | None = None) -> DataFrame:
    """Team games where ``champion`` was picked (in ``slot`` if given, by ``teamname`` if given)."""
    slots = F.filter(
        F.array(*[F.when(F.col(f"pick{n}") == F.lit(champion), F.lit(n)) for n in PICK_SLOTS]),
        lambda s: s.isNotNull(),
    )
    if slot is not None:
        slots = F.filter(slots, lambda s: s == F.lit(int(slot)))
    rows = history
    if teamname is not None:
        rows = rows.where(F.col("teamname") == F.lit(teamname))
    return rows.select("gameid", "side", "teamname", "result", slots.alias("slots")).where(F.size("slots") > 0)


def team_win_loss(df: DataFrame) -> DataFrame:
    """Games lost and won per team."""
    return df.groupBy("teamname").agg(
        F.count_if(F.col("result") == 0).alias("losses"),
        F.count_if(F.col("result") == 1).alias("wins"),
    )


def encode_picks(history: DataFrame) -> DataFrame:
    """Per slot, each champion's 0-based rank in that slot's sorted vocabulary.

    Distinct (slot, champion) pairs are few, so the ranking window runs on a
    table bounded by slots x champions.
    """
    vocab = pick_occurrences(history, extra=()).select("slot", "champion").distinct()
    w = Window.partitionBy("slot").orderBy("champion")
    return vocab.select("slot", "champion", (F.row_number().over(w) - 1).cast("int").alias("code"))


def leak_free_pick_stats(history: DataFrame, order: Sequence[str] = ("date", "gameid")) -> DataFrame:
    """Per row and slot: the team's earlier occurrences of that pick and their share of wins.

    Occurrences are summed per (row, champion) first, then a running sum over
    each (teamname, champion) series, ordered by date (nulls last) and gameid,
    counts only strictly earlier rows. The per-row results are folded back
    into one row per game side with a map of at most five entries, so no join
    against the big table is needed.
    """
    keys = list(ROW_KEY)
    own = [c for c in order if c not in keys]
    base = history.select(*keys, "teamname", "result", *own, picks_array().alias("_picks"))
    occ = base.select(
        *keys, "teamname", "result", *own, "_picks", F.explode("_picks").alias("champion")
    ).where(F.col("champion").isNotNull())
    per_row = occ.groupBy(*keys, "teamname", "champion", *own, "result").agg(
        F.count(F.lit(1)).alias("n"), F.first("_picks").alias("_picks")
    )
    # Running totals split by month: offsets from a small (team, champion, month) table,
    # then a running sum within each month, so no task holds a whole (team, champion) series.
    per_row = per_row.withColumn("_b", F.coalesce(F.substring(F.col("date"), 1, 7), F.lit("~")))
    totals = per_row.groupBy("teamname", "champion", "_b").agg(
        F.sum("n").alias("_bn"), F.sum(F.col("n") * F.col("result")).alias("_bw")
    )
    before = Window.partitionBy("teamname", "champion").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "teamname", "champion", "_b",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_og"),
        F.coalesce(F.sum("_bw").over(before), F.lit(0)).alias("_ow"),
    )
    w = (
        Window.partitionBy("teamname", "champion", "_b")
        .orderBy(*[F.col(c).asc_nulls_last() for c in order], *[F.col(k) for k in keys if k not in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior = per_row.join(offsets, ["teamname", "champion", "_b"]).select(
        *keys, "teamname", "champion", "_picks",
        (F.col("_og") + F.coalesce(F.sum("n").over(w), F.lit(0))).alias("g"),
        (F.col("_ow") + F.coalesce(F.sum(F.col("n") * F.col("result")).over(w), F.lit(0))).alias("w"),
    )
    folded = prior.groupBy(*keys, "teamname").agg(
        F.first("_picks").alias("_picks"),
        F.map_from_entries(F.collect_list(F.struct("champion", F.struct("g", "w")))).alias("_prior"),
    )
    no_picks = base.where(F.size(F.filter("_picks", lambda c: c.isNotNull())) == 0).select(
        *keys, "teamname", "_picks", F.create_map().cast("map<string,struct<g:bigint,w:bigint>>").alias("_prior")
    )
    rows = folded.unionByName(no_picks)
    stat = {n: F.element_at("_prior", F.element_at("_picks", n)) for n in PICK_SLOTS}
    games = {n: F.coalesce(stat[n]["g"], F.lit(0)).cast("bigint") for n in PICK_SLOTS}
    return rows.select(
        *keys, "teamname",
        *[F.coalesce(F.try_divide(stat[n]["w"].cast("double"), stat[n]["g"]), F.lit(0.0)).alias(f"winrate_pick{n}")
          for n in PICK_SLOTS],
        *[games[n].alias(f"count_pick{n}") for n in PICK_SLOTS],
    )


def distinct_picks() -> F.Column:
    return F.array_distinct(F.filter(picks_array(), lambda c: c.isNotNull()))


def champion_pair_stats(games: DataFrame) -> DataFrame:
    """Games and wins of every champion with each other one on its side, and against each one on another side.

    Each team game counts a pair once. Pairs are made within one game's few rows and counted map-side, so a pair that
    every game holds costs no more shuffle than a rare one.
    """
    sides = games.groupBy("gameid").agg(F.collect_list(F.struct(
        "result", distinct_picks().alias("picks"), F.col("participantid").alias("id"))).alias("sides"))
    pairs = sides.select("sides", F.explode("sides").alias("own")).select(
        "own", F.array_distinct(F.flatten(F.transform(
            F.filter("sides", lambda s: s["id"] != F.col("own.id")), lambda s: s["picks"]))).alias("others"))
    met = pairs.select("own", F.explode("own.picks").alias("champion"), "others").select(
        "champion", F.col("own.result").alias("result"), F.explode(F.concat(
            F.transform("own.picks", lambda o: F.struct(F.lit("with").alias("relation"), o.alias("other"))),
            F.transform("others", lambda o: F.struct(F.lit("against").alias("relation"), o.alias("other"))))).alias("p"))
    counted = met.where("p.relation = 'against' OR p.other != champion").groupBy("p.relation", "champion", "p.other").agg(
        F.count(F.lit(1)).alias("games"), F.sum("result").cast("bigint").alias("wins"))
    return counted.withColumn("winrate", F.col("wins") / F.col("games"))


def champion_patch_meta(games: DataFrame) -> DataFrame:
    """Per patch and champion: how many games picked or banned it, in what share of them, and how often it won.

    A team game counts a champion once among its picks and once among its bans. ``games`` of a patch are all its games,
    also those without a recorded draft.
    """
    bans = F.array_distinct(F.filter(picks_array(BAN_COLUMNS), lambda c: c.isNotNull()))
    chosen = F.concat(
        F.transform(distinct_picks(), lambda c: F.struct(c.alias("champion"), F.lit(1).alias("pick"), F.lit(0).alias("ban"))),
        F.transform(bans, lambda c: F.struct(c.alias("champion"), F.lit(0).alias("pick"), F.lit(1).alias("ban"))))
    per_game = games.select("patch", "gameid", "result", F.explode(chosen).alias("c")).groupBy(
        "patch", "c.champion", "gameid").agg(
        F.sum("c.pick").alias("picks"), F.sum("c.ban").alias("bans"),
        F.sum(F.when(F.col("c.pick") == 1, F.col("result"))).alias("wins"))
    champions = per_game.groupBy("patch", "champion").agg(
        F.count(F.lit(1)).alias("present"), F.sum("picks").alias("picks"), F.sum("bans").alias("bans"), F.sum("wins").alias("wins"))
    totals = games.select("patch", "gameid").distinct().groupBy("patch").agg(F.count(F.lit(1)).alias("games"))
    return champions.join(totals, "patch").select(
        "patch", "champion", "games", "picks", "bans", (F.col("present") / F.col("games")).alias("presence"),
        F.try_divide("wins", "picks").alias("winrate"))


def missing_pick_candidates(drafts: DataFrame, raw: DataFrame) -> DataFrame:
    """For drafts that lack picks: the empty slots, and champions that the side's players played but the draft lacks.

    ``raw`` holds the player rows; only those of the games concerned are brought to their newest version.
    """
    lacking = drafts.where(" OR ".join(f"{c} IS NULL" for c in PICK_COLUMNS)).select(
        "gameid", "side", "teamname", F.filter(picks_array(), lambda c: c.isNotNull()).alias("known"),
        F.filter(F.array(*[F.when(F.col(f"pick{n}").isNull(), F.lit(n)) for n in PICK_SLOTS]),
                 lambda n: n.isNotNull()).alias("empty_slots"))
    players = raw.where("position != 'team'").select("gameid", "participantid", "side", "champion", "ingested_at")
    players = latest_versions(players.join(lacking.select("gameid").distinct(), "gameid", "left_semi"))
    played = players.groupBy("gameid", "side").agg(F.collect_set("champion").alias("played"))
    nobody = F.array().cast("array<string>")
    return lacking.join(played, ["gameid", "side"], "left").select(
        "gameid", "side", "teamname", "empty_slots",
        F.array_sort(F.array_except(F.coalesce("played", nobody), "known")).alias("candidates"))
