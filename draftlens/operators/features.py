"""Model features: feature groups, the feature matrix, splits, folds, scaling, correlation.

Splits and folds need an exact rank of each row within its label under a
seeded hash order. A window partitioned by a binary label would put each
class in a single task, so rows are ranked within (label, hash bucket) and
shifted by the bucket's offset, read from a small table of bucket counts
(labels x buckets rows). Every task then handles about 1/buckets of a class.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.functions.constants import FEATURE_GROUPS, MODEL_FEATURES, PICK_SLOTS, SEED
from draftlens.sources.tables import ROW_KEY


def feature_group_table(spark: SparkSession, groups: Mapping[str, Sequence[str]] = FEATURE_GROUPS) -> DataFrame:
    """``(group, column_name, position)`` of every named feature group, 0-based within the group."""
    rows = [(g, c, i) for g, cols in groups.items() for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "group string, column_name string, position int")


def select_column_group(df: DataFrame, group: str | None = None, label: str = "result") -> DataFrame:
    """Project a named feature group plus the label; an absent or unknown group gives all model features."""
    cols = FEATURE_GROUPS.get(group) if group else None
    cols = list(cols) if cols else list(MODEL_FEATURES)
    return df.select(*[c for c in cols if c in df.columns], label)


def hashed_rank(df: DataFrame, keys: Sequence[str], groups: Sequence[str] = (), seed: int = SEED,
                bucket_bits: int = 12) -> DataFrame:
    """Add ``_rank`` (0-based, within ``groups``) and ``_size`` (rows in the group) under a seeded hash order.

    The order depends only on key values and the seed, so the same data gives
    the same ranks under any partitioning.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    group_cols = list(groups) or ["_all"]
    d = df.withColumn("_h", h).withColumn("_b", F.shiftright("_h", 64 - bucket_bits))
    if not groups:
        d = d.withColumn("_all", F.lit(0))
    counts = d.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group_cols, "_b",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*group_cols)).alias("_size"),
    )
    local = Window.partitionBy(*group_cols, "_b").orderBy("_h", *keys)
    ranked = d.withColumn("_local", F.row_number().over(local)).join(
        F.broadcast(offsets), [*group_cols, "_b"]
    )
    out = ranked.withColumn("_rank", F.col("_offset") + F.col("_local") - 1).drop("_h", "_b", "_local", "_offset")
    return out.drop("_all") if not groups else out


def stratified_split(df: DataFrame, label: str = "result", test_size: float = 0.2, seed: int = SEED,
                     keys: Sequence[str] = ROW_KEY) -> DataFrame:
    """Add ``subset``: exactly round(test_size * k) rows of each label value (half up) are 'test'."""
    ranked = hashed_rank(df, keys, [label], seed)
    n_test = F.floor(F.lit(test_size) * F.col("_size") + F.lit(0.5))
    return ranked.withColumn(
        "subset", F.when(F.col("_rank") < n_test, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_rank", "_size")


def stratified_folds(df: DataFrame, k: int = 5, label: str = "result", seed: int = SEED,
                     keys: Sequence[str] = ROW_KEY) -> DataFrame:
    """Add ``fold`` in 0..k-1; within each label value fold sizes differ by at most one."""
    ranked = hashed_rank(df, keys, [label], seed)
    return ranked.withColumn(
        "fold", F.floor(F.col("_rank") * F.lit(k) / F.col("_size")).cast("int")
    ).drop("_rank", "_size")


def game_grouped_split(df: DataFrame, test_size: float = 0.2, seed: int = SEED, game: str = "gameid") -> DataFrame:
    """Add ``subset`` by game: exactly round(test_size * games) games are 'test', both rows together."""
    games = df.select(game).distinct()
    ranked = hashed_rank(games, [game], (), seed)
    n_test = F.floor(F.lit(test_size) * F.col("_size") + F.lit(0.5))
    chosen = ranked.select(game, F.when(F.col("_rank") < n_test, "test").otherwise("train").alias("subset"))
    return df.join(chosen, game)


def fit_standardizer(train: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population deviation of each column over non-null training values (one aggregate row)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def apply_standardizer(df: DataFrame, params: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """``(x - mean) / sd``, or ``x - mean`` when sd is 0; null stays null."""
    out = {}
    for c, (mean, sd) in params.items():
        x = F.col(c).cast("double")
        if mean is None:
            out[c] = F.lit(None).cast("double")
        elif not sd:
            out[c] = x - F.lit(mean)
        else:
            out[c] = (x - F.lit(mean)) / F.lit(sd)
    return df.withColumns(out)


def feature_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair, over rows where both are non-null, in one aggregate pass.

    Each row is stacked into one ``(col_a, col_b, x, y)`` row per unordered
    pair and the ``regr_*`` sums are taken per pair, so partial aggregation
    ships one row per pair and map task. Null when fewer than two such rows or
    either side has zero variance there.
    """
    cols = list(columns)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]

    def value(c: str) -> str:
        return f"cast(`{c}` as double)"

    stacked = df.selectExpr("stack({}, {}) as (col_a, col_b, x, y)".format(len(pairs), ", ".join(
        f"'{cols[i]}', '{cols[j]}', {value(cols[i])}, {value(cols[j])}" for i, j in pairs)))
    sums = stacked.groupBy("col_a", "col_b").agg(
        F.regr_count("y", "x").alias("n"), F.regr_sxy("y", "x").alias("xy"),
        F.regr_sxx("y", "x").alias("xx"), F.regr_syy("y", "x").alias("yy"),
    )
    r = F.when((F.col("n") >= 2) & (F.col("xx") > 0) & (F.col("yy") > 0), F.col("xy") / F.sqrt(F.col("xx") * F.col("yy")))
    forward = F.struct(F.col("col_a"), F.col("col_b"), r.alias("r"))
    backward = F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), r.alias("r"))
    both = F.when(F.col("col_a") == F.col("col_b"), F.array(forward)).otherwise(F.array(forward, backward))
    return sums.select(F.explode(both).alias("e")).select("e.col_a", "e.col_b", "e.r")


def encode_features(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``pickN_encoded`` from the per-slot vocabulary; a null or unknown pick gets a null code.

    The vocabulary is bounded by slots x champion pool (a few hundred rows),
    so it is read once and applied as one literal map per slot: no join.
    """
    codes: dict[int, dict[str, int]] = {}
    for r in vocabulary.select("slot", "champion", "code").collect():
        codes.setdefault(int(r["slot"]), {})[r["champion"]] = int(r["code"])

    def lookup(n: int) -> F.Column:
        entries = codes.get(n, {})
        if not entries:
            return F.lit(None).cast("int")
        pairs = [x for champion, code in sorted(entries.items()) for x in (F.lit(champion), F.lit(code))]
        return F.create_map(*pairs)[F.col(f"pick{n}")].cast("int")

    return df.withColumns({f"pick{n}_encoded": lookup(n) for n in PICK_SLOTS})


def feature_matrix(training: DataFrame, vocabulary: DataFrame, keys: Sequence[str] = ROW_KEY,
                   label: str = "result") -> DataFrame:
    """The 55 model features in training order and the label; nulls stay null."""
    coded = encode_features(training, vocabulary)
    casts = {c: "int" for c in MODEL_FEATURES[:5]}
    casts |= {c: "bigint" for c in MODEL_FEATURES[10:15]}
    return coded.select(
        *keys,
        *[F.col(c).cast(casts.get(c, "double")).alias(c) for c in MODEL_FEATURES],
        F.col(label).cast("int").alias(label),
    )

