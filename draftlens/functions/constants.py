"""Fixed vocabularies of the match data: leagues, column lists, feature groups.

These values define what the curated and training tables contain, so they are
kept together here and every operator takes them as overridable defaults.
"""

from __future__ import annotations

# The eleven major leagues kept by curation (exact, case-sensitive codes).
MAJOR_LEAGUES = ("LCK", "LPL", "LEC", "LCS", "VCS", "PCS", "LLA", "CBLOL", "WLDs", "EWC", "MSI")

# League whose history feeds champion statistics, recent form and the model.
HISTORY_LEAGUE = "LCK"

# Years kept in the curated table.
CURATED_YEARS = (2023, 2024)

PICK_SLOTS = (1, 2, 3, 4, 5)
BAN_COLUMNS = tuple(f"ban{n}" for n in PICK_SLOTS)
PICK_COLUMNS = tuple(f"pick{n}" for n in PICK_SLOTS)
DRAFT_COLUMNS = BAN_COLUMNS + PICK_COLUMNS

# Minute markers of time statistics, in the order they are looked for in a name.
MINUTE_MARKERS = (10, 15, 20, 25)

# Columns over 70% null in the raw export, dropped by name.
SPARSE_COLUMNS = ("url", "dragons_type_unknown", "monsterkillsenemyjungle", "monsterkillsownjungle")
# Columns that repeat other columns.
REDUNDANT_COLUMNS = ("teamkills", "teamdeaths")
# Match metadata, not a property of play.
METADATA_COLUMNS = (
    "year", "league", "datacompleteness", "split", "playoffs", "game", "patch", "side", "position", "teamid",
)
# Objectives taken early in a game; kept in history, left out of the model.
EARLY_OBJECTIVES = ("firsttower", "firstbaron", "firstmidtower", "firstdragon", "turretplates")
# Columns that carry only player-row values and are empty on team rows.
PLAYER_ONLY_COLUMNS = ("playername", "playerid", "champion", "damageshare", "earnedgoldshare")
MULTIKILL_PARTS = ("doublekills", "triplekills", "quadrakills", "pentakills")

DROP_PRESETS = {
    "sparse": SPARSE_COLUMNS,
    "redundant": REDUNDANT_COLUMNS,
    "metadata": METADATA_COLUMNS,
    "early_objectives": EARLY_OBJECTIVES,
}

# Named feature groups in training order. "objectives" also lists the early
# objectives at its end, for correlation and recent form; the model skips them.
FEATURE_GROUPS: dict[str, tuple[str, ...]] = {
    "encoded_picks": tuple(f"pick{n}_encoded" for n in PICK_SLOTS),
    "historical_performance": tuple(f"winrate_pick{n}" for n in PICK_SLOTS),
    "pick_frequency": tuple(f"count_pick{n}" for n in PICK_SLOTS),
    "overall_performance": ("kills", "deaths", "assists", "team_kpm", "ckpm", "gspd", "gpr", "gamelength"),
    "objectives": (
        "firstblood", "dragons", "elementaldrakes", "firstherald", "heralds", "barons", "firsttothreetowers",
        "firsttower", "firstbaron", "firstmidtower", "firstdragon", "turretplates",
    ),
    "economy": (
        "earned_gpm", "goldat15", "goldat20", "goldat25", "golddiffat15", "golddiffat20", "golddiffat25",
        "xpdiffat20", "xpdiffat25",
    ),
    "vision": ("wardsplaced", "visionscore", "wardskilled", "controlwardsbought"),
    "farm": ("cspm", "minionkills", "monsterkills", "csat15", "csdiffat15", "csat20", "csdiffat20", "csat25", "csdiffat25"),
    "combat": ("damagetochampions", "damagetakenperminute", "damagemitigatedperminute"),
}

# Raw columns by theme, for analysts; they are not model features.
RAW_COLUMN_GROUPS: dict[str, tuple[str, ...]] = {
    "raw_game_basic": ("gameid", "league", "year", "split", "playoffs", "date", "game", "patch", "gamelength", "result"),
    "raw_team_identity": ("participantid", "side", "position", "teamname", "teamid"),
    "raw_draft": DRAFT_COLUMNS,
    "raw_combat": (
        "kills", "deaths", "assists", "doublekills", "triplekills", "quadrakills", "pentakills", "firstblood",
        "team_kpm", "ckpm",
    ),
    "raw_objectives": (
        "firstdragon", "dragons", "opp_dragons", "elementaldrakes", "opp_elementaldrakes", "infernals", "mountains",
        "clouds", "oceans", "chemtechs", "hextechs", "elders", "firstherald", "heralds", "firstbaron", "barons",
    ),
    "raw_structure": (
        "firsttower", "towers", "opp_towers", "firstmidtower", "firsttothreetowers", "turretplates",
        "opp_turretplates", "inhibitors", "opp_inhibitors",
    ),
    "raw_damage_vision": (
        "damagetochampions", "dpm", "damagetakenperminute", "damagemitigatedperminute", "wardsplaced", "wpm",
        "wardskilled", "wcpm", "controlwardsbought", "visionscore", "vspm",
    ),
    "raw_economy": (
        "totalgold", "earnedgold", "earned_gpm", "goldspent", "gspd", "gpr", "minionkills", "monsterkills", "cspm",
    ),
}

PERFORMANCE_GROUPS = ("overall_performance", "objectives", "economy", "vision", "farm", "combat")

# The 40 per-game measures the model uses: performance groups without the early objectives.
MODEL_MEASURES = tuple(
    c for g in PERFORMANCE_GROUPS for c in FEATURE_GROUPS[g] if c not in EARLY_OBJECTIVES
)
PICK_STAT_COLUMNS = FEATURE_GROUPS["historical_performance"] + FEATURE_GROUPS["pick_frequency"]
# The 55 model features in training order.
MODEL_FEATURES = FEATURE_GROUPS["encoded_picks"] + PICK_STAT_COLUMNS + MODEL_MEASURES
# Early objectives in the order recent form reports them.
FORM_EARLY_OBJECTIVES = ("firstdragon", "firstbaron", "firsttower", "firstmidtower", "turretplates")
# Means kept per team as recent form: the 40 measures, the early objectives and the pick statistics.
RECENT_FORM_COLUMNS = MODEL_MEASURES + FORM_EARLY_OBJECTIVES + PICK_STAT_COLUMNS

# Model families in declaration order; ties in model choice go to the earlier one.
MODEL_FAMILIES = ("boosted_trees", "mlp", "random_forest")

# Exhaustive tuning grids per family, in parameter names of the library.
FULL_GRIDS: dict[str, dict[str, tuple]] = {
    "boosted_trees": {
        "maxIter": (100, 200, 300),
        "maxDepth": (4, 6, 8),
        "stepSize": (0.01, 0.1, 0.3),
        "subsamplingRate": (0.8, 0.9, 1.0),
    },
    "mlp": {
        "hidden": ((64, 32), (128, 64), (256, 128), (128, 64, 32)),
        "maxIter": (300, 500),
    },
    "random_forest": {
        "numTrees": (100, 200, 300),
        "maxDepth": (4, 6, 8),
        "minInstancesPerNode": (1, 2, 4),
        "featureSubsetStrategy": ("sqrt", "log2"),
    },
}

# Default parameters of each family before tuning.
BASE_PARAMS: dict[str, dict] = {
    "boosted_trees": {"maxIter": 200, "maxDepth": 6, "stepSize": 0.1, "seed": 42},
    "mlp": {"hidden": (128, 64), "maxIter": 300, "seed": 42},
    "random_forest": {"numTrees": 200, "maxDepth": 6, "seed": 42},
}

SEED = 42
