"""Draft jobs: champion statistics of history and the per-pick view of proposed matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftlens.functions.constants import DRAFT_COLUMNS
from draftlens.operators import drafts as ops
from draftlens.operators import names
from draftlens.operators import requests as req
from draftlens.operators.curate import apply_draft_corrections
from draftlens.operators.similar_drafts import similar_drafts
from draftlens.session import work_path
from draftlens.sources.tables import draft_fixes, history, major_team_games, match_requests, match_rows


def lck_history(spark: SparkSession, root: str) -> DataFrame:
    return history(match_rows(spark, root))


def materialized_history(spark: SparkSession, root: str) -> DataFrame:
    """History team games written once to the checkpoint folder.

    Jobs that derive several lookups from history read this copy instead of
    deduplicating the raw export once per lookup.
    """
    return lck_history(spark, root).checkpoint(eager=True)


def history_with_pick_stats(spark: SparkSession, root: str, rows: DataFrame | None = None) -> DataFrame:
    """History rows with each pick's team win rate and game count attached."""
    rows = lck_history(spark, root) if rows is None else rows
    return ops.attach_pick_stats(rows, ops.team_champion_stats(rows))


def team_champion_stats(spark: SparkSession, root: str) -> DataFrame:
    """Games, wins and win rate of each team with each champion it picked in history."""
    return ops.team_champion_stats(lck_history(spark, root)).select("teamname", "champion", "games", "wins", "winrate")


def champion_winrate_grains(spark: SparkSession, root: str) -> DataFrame:
    """Champion games and win rates by team and slot, slot, team, and overall."""
    return ops.champion_winrate_grains(lck_history(spark, root))


def attach_pick_stats(spark: SparkSession, root: str) -> DataFrame:
    """Every history row with its five picks' team win rates and game counts."""
    cols = ["gameid", "side", "teamname"] + [f"winrate_pick{n}" for n in range(1, 6)] + [
        f"count_pick{n}" for n in range(1, 6)
    ]
    return history_with_pick_stats(spark, root).select(*cols)


def champion_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every champion picked in history, bans excluded."""
    return ops.champion_catalog(lck_history(spark, root))


def games_with_champion(spark: SparkSession, root: str, champion: str | None = None, teamname: str | None = None,
                        slot: int | None = None) -> DataFrame:
    """History games where a champion was picked; defaults to the most picked champion of history."""
    rows = lck_history(spark, root)
    if champion is None:
        top = ops.pick_occurrences(rows, extra=()).groupBy("champion").count().orderBy("count", "champion",
                                                                                       ascending=[False, True])
        first = top.first()
        champion = first["champion"] if first else ""
    return ops.games_with_champion(rows, champion, teamname, slot)


def team_win_loss(spark: SparkSession, root: str) -> DataFrame:
    """Wins and losses per team over major-league team games."""
    return ops.team_win_loss(major_team_games(match_rows(spark, root)))


def encode_picks(spark: SparkSession, root: str) -> DataFrame:
    """Per-slot numeric codes of champions, the model's pick features."""
    return ops.encode_picks(lck_history(spark, root))


def leak_free_pick_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-pick team win rates from earlier games only."""
    return ops.leak_free_pick_stats(lck_history(spark, root))


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Reasons that block scoring each proposed match."""
    rows = materialized_history(spark, root)
    return req.validate_requests(match_requests(spark, root), rows, ops.encode_picks(rows))


def draft_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Per requested pick, the team's mean pick statistics from games with it in that slot."""
    return req.draft_history_features(match_requests(spark, root), history_with_pick_stats(spark, root))


def draft_champion_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per requested pick, games and win rates at the four champion grains."""
    grains = ops.champion_winrate_grains(lck_history(spark, root)).checkpoint(eager=True)
    return req.draft_champion_stats(match_requests(spark, root), grains)


def draft_key_factors(spark: SparkSession, root: str) -> DataFrame:
    """Per requested side: mean overall win rate of its first two picks and total team games."""
    return req.draft_key_factors(draft_champion_stats(spark, root))


def corrected_drafts(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Major-league team games with corrected draft columns, their keys and ``columns``."""
    games = major_team_games(match_rows(spark, root))
    rows = games.select("gameid", "participantid", "side", "teamname", "result", *DRAFT_COLUMNS, *columns)
    return apply_draft_corrections(rows, draft_fixes(spark, root))


def champion_pair_stats(spark: SparkSession, root: str) -> DataFrame:
    """Which champions win together, and which beat which, over major-league games."""
    return ops.champion_pair_stats(corrected_drafts(spark, root))


def champion_patch_meta(spark: SparkSession, root: str) -> DataFrame:
    """How often each champion is picked or banned in each patch, and how often it wins."""
    return ops.champion_patch_meta(corrected_drafts(spark, root, "patch"))


def suggest_missing_picks(spark: SparkSession, root: str) -> DataFrame:
    """Champions that may fill the empty pick slots of major-league drafts, taken from the player rows."""
    raw = match_rows(spark, root)
    return ops.missing_pick_candidates(major_team_games(raw), raw)


def find_similar_drafts(spark: SparkSession, root: str) -> DataFrame:
    """The ten past drafts most like each requested one, and how they ended."""
    return similar_drafts(match_requests(spark, root), corrected_drafts(spark, root, "date"))


def repair_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Match requests with misspelt names repaired; names nobody knows are written to ``unresolved`` under ``out``."""
    out = out or work_path(spark, "repaired_requests")
    found = names.repaired_names(match_requests(spark, root), names.known_names(match_rows(spark, root)))
    found.write.mode("errorifexists").parquet(f"{out}/names")
    written = spark.read.parquet(f"{out}/names")
    written.where("unresolved").select("request_id", "kind", "place", "name").write.mode("errorifexists").parquet(f"{out}/unresolved")
    return names.repaired_requests(written)
