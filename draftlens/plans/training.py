"""Training jobs: the three win classifiers, importances, learning curves, grid search, the whole job.

Modeling rows are the feature matrix without rows holding a null feature.
They are written once per input folder and session, so every fit reads a
small Parquet table instead of re-running curation.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.functions.constants import BASE_PARAMS, FULL_GRIDS, MODEL_FAMILIES, MODEL_FEATURES, SEED
from draftlens.functions.columns import any_null
from draftlens.operators import features as fo
from draftlens.operators import models as mo
from draftlens.operators.forests import candidate_accuracies, shared_fits
from draftlens.operators.metrics import classification_report, family_order, search_summary
from draftlens.plans.features import feature_matrix
from draftlens.plans.stored import StoredResults
from draftlens.session import work_path
from draftlens.sources.tables import input_fingerprint

CURVE_FRACTIONS = tuple(round(0.1 * i, 1) for i in range(1, 11))
PARALLELISM = 8

_MODELING_CACHE: dict[tuple[int, str], str] = {}
# Fits and their scores within this process, keyed by the written modeling table, the rows used, the family
# and its parameters. Fits are seeded and read a fixed table, so a repeated fit would give the same model.
_RESULTS: dict[tuple, object] = {}


def _params_key(params: Mapping) -> tuple:
    return tuple(sorted((k, str(v)) for k, v in params.items()))


def memo(key: tuple, compute):
    if key not in _RESULTS:
        _RESULTS[key] = compute()
    return _RESULTS[key]


class ModelingData:
    """Complete feature rows with their train/test subset, and how many rows were dropped for nulls."""

    def __init__(self, rows: DataFrame, total: int, dropped: int, path: str = ""):
        self.rows, self.total, self.dropped, self.path = rows, total, dropped, path

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("subset") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("subset") == "test")


def modeling_data(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = SEED) -> ModelingData:
    """Feature rows without nulls, split 80/20 within each label, written once per session and state of the inputs."""
    key = (id(spark.sparkContext), input_fingerprint(spark, root))
    path = _MODELING_CACHE.get(key)
    if path is None:
        path = work_path(spark, "modeling_rows")
        fm = feature_matrix(spark, root)
        counted = fm.withColumn("_has_null", any_null(MODEL_FEATURES))
        counted.write.mode("errorifexists").parquet(f"{path}/all")
        everything = spark.read.parquet(f"{path}/all")
        stats = everything.agg(F.count(F.lit(1)).alias("n"), F.count_if("_has_null").alias("dropped")).first()
        complete = everything.where(~F.col("_has_null")).drop("_has_null")
        split = fo.stratified_split(complete, "result", test_size, seed)
        n = stats["n"] - stats["dropped"]
        split.repartition(mo.training_partitions(n, spark.sparkContext.defaultParallelism)).write.mode("errorifexists").parquet(f"{path}/rows")
        spark.createDataFrame([(stats["n"], stats["dropped"])], "rows long, dropped_for_nulls long").write.mode(
            "overwrite").parquet(f"{path}/dropped_report")
        _MODELING_CACHE[key] = path
    report = spark.read.parquet(f"{path}/dropped_report").first()
    return ModelingData(spark.read.parquet(f"{path}/rows"), report["rows"], report["dropped_for_nulls"], path)


def fitted_family(data: ModelingData, family: str, params: Mapping | None = None) -> mo.FittedModel:
    """The family's model on the training subset."""
    params = dict(BASE_PARAMS[family] if params is None else params)
    return memo((data.path, "fit", family, _params_key(params)), lambda: mo.fit(family, params, data.train))


def fit_family(data: ModelingData, family: str, params: Mapping | None = None) -> tuple[mo.FittedModel, float, float]:
    """Fit on the training subset; (model, train accuracy, test accuracy)."""
    params = dict(BASE_PARAMS[family] if params is None else params)

    def compute():
        fitted = fitted_family(data, family, params)
        return fitted, fitted.accuracy(data.train), fitted.accuracy(data.test)

    return memo((data.path, "train", family, _params_key(params)), compute)


def _accuracy_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "model string, train_accuracy double, test_accuracy double")


def train_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees (200 rounds, depth 6, rate 0.1, seed 42): train and test accuracy."""
    _, tr, te = fit_family(modeling_data(spark, root), "boosted_trees")
    return _accuracy_frame(spark, [("boosted_trees", tr, te)])


def train_mlp(spark: SparkSession, root: str) -> DataFrame:
    """Network with hidden layers 128 and 64, up to 300 iterations, seed 42: train and test accuracy."""
    _, tr, te = fit_family(modeling_data(spark, root), "mlp")
    return _accuracy_frame(spark, [("mlp", tr, te)])


def train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Forest of 200 trees of depth 6, seed 42: train and test accuracy."""
    _, tr, te = fit_family(modeling_data(spark, root), "random_forest")
    return _accuracy_frame(spark, [("random_forest", tr, te)])


def importance_frame(spark: SparkSession, models: Sequence[mo.FittedModel]) -> DataFrame:
    rows = [(m.family, f, v) for m in models for f, v in m.importances()]
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance of each of the 55 features in the fitted boosted-tree and forest models."""
    data = modeling_data(spark, root)
    fits = mo.run_parallel([lambda f=f: fitted_family(data, f) for f in ("boosted_trees", "random_forest")], 2)
    return importance_frame(spark, fits)


def learning_curve_scores(spark: SparkSession, data: ModelingData, families: Sequence[str] = MODEL_FAMILIES,
                          fractions: Sequence[float] = CURVE_FRACTIONS, k: int = 5, seed: int = SEED,
                          parallelism: int = PARALLELISM) -> DataFrame:
    """Train and validation accuracy per family, fold and training size (a fraction of the other folds)."""
    rows = data.rows.drop("subset")
    path = work_path(spark, "learning_curve")
    fo.stratified_folds(rows, k, "result", seed).write.mode("errorifexists").parquet(f"{path}/folds")
    folded = spark.read.parquet(f"{path}/folds")
    pools = {}
    for f in range(k):
        pool = fo.hashed_rank(folded.where(F.col("fold") != f), ["gameid", "side"], (), seed)
        pool.write.mode("errorifexists").parquet(f"{path}/pool_{f}")
        pools[f] = spark.read.parquet(f"{path}/pool_{f}")
    sizes = {f: pools[f].select(F.max("_size")).first()[0] or 0 for f in range(k)}

    def task(family: str, f: int, frac: float):
        n = int(math.floor(frac * sizes[f] + 1e-9))
        subset = pools[f].where(F.col("_rank") < n).drop("_rank", "_size", "fold")
        valid = folded.where(F.col("fold") == f).drop("fold")

        def compute():
            if subset.select("result").distinct().count() < 2:
                return (family, n, f, None, None)  # a single class cannot be learnt from
            fitted = mo.fit(family, BASE_PARAMS[family], subset)
            return (family, n, f, fitted.accuracy(subset), fitted.accuracy(valid))

        return memo((data.path, "curve", k, seed, f, n, family, _params_key(BASE_PARAMS[family])), compute)

    tasks = [lambda a=fam, b=f, c=fr: task(a, b, c) for fam in families for f in range(k) for fr in fractions]
    results = mo.run_parallel(tasks, parallelism)
    return spark.createDataFrame(
        results, "model string, train_size int, fold int, train_accuracy double, valid_accuracy double"
    )


def learning_curve(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of each family at ten training sizes over five folds (150 fits, run concurrently)."""
    return learning_curve_scores(spark, modeling_data(spark, root))


class SearchResult:
    """Best candidate per family, every fold score, the refitted winners and results of extra tasks."""

    def __init__(self, best: DataFrame, scores: DataFrame, fitted: dict[str, mo.FittedModel], extra: list = ()):
        self.best, self.scores, self.fitted, self.extra = best, scores, fitted, list(extra)


def search(spark: SparkSession, data: ModelingData, grids: Mapping[str, Mapping] = FULL_GRIDS, k: int = 5,
           seed: int = SEED, parallelism: int = PARALLELISM, extra_tasks: Sequence = (),
           stored: StoredResults | None = None) -> SearchResult:
    """Exhaustive k-fold search per family over its grid, by mean fold accuracy; the best is refitted.

    One fit serves all candidates that differ only in the number of trees, and for forests in their depth. ``stored``
    keeps the scores of each finished fit, so a stopped search goes on from there. ``extra_tasks`` (other independent
    fits) share the same pool; their results are kept on ``SearchResult.extra``.
    """
    stored = stored or StoredResults(spark, work_path(spark, "search_fits"))
    path = work_path(spark, "grid_search")
    fo.stratified_folds(data.train.drop("subset"), k, "result", seed).write.mode("errorifexists").parquet(path)
    folded = spark.read.parquet(path)
    candidates = {fam: mo.grid_candidates(grid) for fam, grid in grids.items()}

    def task(family: str, params: Mapping, covered: Sequence[int], f: int) -> list[tuple]:
        train = folded.where(F.col("fold") != f).drop("fold")
        valid = folded.where(F.col("fold") == f).drop("fold")
        own = [candidates[family][c] for c in covered]

        def compute() -> list[float | None]:
            return candidate_accuracies(family, mo.fit(family, {**params, "seed": seed}, train), valid, own)

        scores = stored.get(f"{family} fold {f} of {k} seed {seed} {_params_key(params)} {list(map(_params_key, own))}", compute)
        return [(family, c, f, score) for c, score in zip(covered, scores, strict=True)]

    tasks = [lambda a=fam, b=params, c=covered, d=f: task(a, b, c, d)
             for fam in candidates for params, covered in shared_fits(fam, candidates[fam]) for f in range(k)]
    outcome = mo.run_parallel([*tasks, *extra_tasks], parallelism)
    results, extra = [row for rows in outcome[:len(tasks)] for row in rows], outcome[len(tasks):]
    per = {}
    for fam, c, f, acc in results:
        per.setdefault((fam, c), []).append(acc)
    best_rows, fitted, score_rows = [], {}, []
    winners = {}
    for fam in candidates:
        means = []
        for c in range(len(candidates[fam])):
            accs = per[(fam, c)]
            mean = None if any(a is None for a in accs) else sum(accs) / len(accs)
            means.append((c, mean))
        valid_means = [(c, m) for c, m in means if m is not None]
        if valid_means:
            winners[fam] = max(valid_means, key=lambda cm: (cm[1], -cm[0]))
    refits = mo.run_parallel(
        [lambda fam=fam: fit_family(data, fam, {**candidates[fam][winners[fam][0]], "seed": seed}) for fam in winners],
        parallelism,
    )
    for fam, (model, _, test_accuracy) in zip(winners, refits):
        best_c, best_mean = winners[fam]
        fitted[fam] = model
        best_rows.append((fam, mo.params_as_rows(candidates[fam][best_c]), best_mean, test_accuracy))
    for fam, c, f, acc in results:
        score_rows.append((fam, c, mo.params_as_rows(candidates[fam][c]), f, acc))
    best = spark.createDataFrame(
        best_rows,
        "model string, params array<struct<name:string,value:string>>, cv_accuracy double, test_accuracy double",
    )
    scores = spark.createDataFrame(
        score_rows,
        "model string, candidate int, params array<struct<name:string,value:string>>, fold int, accuracy double",
    )
    return SearchResult(best, scores, fitted, extra)


def search_log(spark: SparkSession, root: str) -> StoredResults:
    """Scores of the search fits on these inputs that any earlier run has finished."""
    return StoredResults(spark, work_path(spark, "search_fits", input_fingerprint(spark, root), unique=False))


def grid_search(spark: SparkSession, root: str, grids: Mapping[str, Mapping] = FULL_GRIDS) -> DataFrame:
    """Per family: best grid parameters, their mean fold accuracy and the refitted test accuracy.

    The default ``FULL_GRIDS`` holds 143 candidates, which take 205 fold fits. A stopped search goes on where it ended.
    """
    return search(spark, modeling_data(spark, root), grids, stored=search_log(spark, root)).best


def tune_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate of the forest's grid with its mean and spread over five folds; the best also on the test rows."""
    grid = {"random_forest": FULL_GRIDS["random_forest"]}
    result = search(spark, modeling_data(spark, root), grid, stored=search_log(spark, root))
    best = result.best.select("params", F.lit(True).alias("chosen"), "test_accuracy")
    return (search_summary(result.scores).join(best, "params", "left")
            .select("candidate", "params", F.col("mean_accuracy").alias("cv_accuracy"),
                    F.col("std_accuracy").alias("cv_deviation"), F.coalesce("chosen", F.lit(False)).alias("chosen"),
                    "test_accuracy"))


def evaluate_trained_models(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Precision, recall and F1 of the three model families on their training and test rows.

    Writes every row's win probability under each model.
    """
    out = out or work_path(spark, "trained_model_scores")
    data = modeling_data(spark, root)

    def write_scores(family: str) -> None:
        scored = fitted_family(data, family).score(data.rows)
        scored.select("gameid", "side", "subset", "result", "p_win").write.mode("errorifexists").parquet(f"{out}/model={family}")

    mo.run_parallel([lambda f=f: write_scores(f) for f in MODEL_FAMILIES], len(MODEL_FAMILIES))
    return classification_report(spark.read.parquet(out), ("model", "subset"))


class TrainingResult:
    def __init__(self, summary: DataFrame, chosen: mo.FittedModel, data: ModelingData):
        self.summary, self.chosen, self.data = summary, chosen, data


def train_all(spark: SparkSession, root: str, out: str | None = None, grids: Mapping[str, Mapping] = FULL_GRIDS,
              parallelism: int = PARALLELISM) -> TrainingResult:
    """Baselines, grid search and model choice, with the scores and importances written under ``out``.

    The families are those of ``grids``. Search fits that an earlier, stopped run has finished are not repeated.
    """
    families = [f for f in MODEL_FAMILIES if f in grids]
    out = out or work_path(spark, "training_run")
    data = modeling_data(spark, root)
    result = search(spark, data, grids, parallelism=parallelism,
                    extra_tasks=[lambda f=f: fit_family(data, f) for f in families], stored=search_log(spark, root))
    baseline = {f: r[2] for f, r in zip(families, result.extra)}
    best = {r["model"]: r for r in result.best.collect()}
    rows = []
    for f in families:
        r = best.get(f)
        rows.append((f, baseline[f], r["test_accuracy"] if r else None, r["cv_accuracy"] if r else None))
    summary = spark.createDataFrame(rows, "model string, baseline_accuracy double, tuned_accuracy double, "
                                          "cv_accuracy double")
    ranked = summary.where(F.col("tuned_accuracy").isNotNull()).orderBy(
        F.desc("tuned_accuracy"), family_order()).first()
    chosen_family = ranked["model"]
    summary = summary.withColumn("chosen", F.col("model") == F.lit(chosen_family))
    summary.write.mode("errorifexists").parquet(f"{out}/summary")
    result.scores.write.mode("errorifexists").parquet(f"{out}/search_scores")
    importance_frame(spark, [m for f, m in result.fitted.items() if f != "mlp"]).write.mode("errorifexists").parquet(
        f"{out}/feature_importances")
    spark.createDataFrame([(data.total, data.dropped)], "rows long, dropped_for_nulls long").write.mode(
        "overwrite").parquet(f"{out}/dropped_for_nulls")
    return TrainingResult(spark.read.parquet(f"{out}/summary"), result.fitted[chosen_family], data)
