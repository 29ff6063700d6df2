"""Evaluation jobs over stored model outputs: scores, importances, curves and search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftlens.operators import metrics as ops
from draftlens.operators.calibration import calibrated_probabilities
from draftlens.sources.tables import read_table


def model_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per model, stage and subset from stored win probabilities."""
    return ops.model_accuracy(read_table(spark, root, "model_scores"))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages."""
    return ops.classification_report(read_table(spark, root, "model_scores"))


def normalize_matchup(spark: SparkSession, root: str) -> DataFrame:
    """Side probabilities of each game scaled to sum to one."""
    scores = read_table(spark, root, "model_scores")
    return ops.normalize_matchup(scores).select("model", "stage", "gameid", "side", "p_match")


def tuning_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Test accuracy of each model before and after tuning."""
    return ops.tuning_comparison(read_table(spark, root, "model_scores"))


def select_best_model(spark: SparkSession, root: str) -> DataFrame:
    """The tuned model with the highest test accuracy."""
    return ops.select_best_model(read_table(spark, root, "model_scores"))


def learning_curve_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of learning-curve accuracies per model and training size."""
    return ops.learning_curve_summary(read_table(spark, root, "curve_scores"))


def best_search_candidate(spark: SparkSession, root: str) -> DataFrame:
    """Each model's best grid-search candidate by mean fold accuracy."""
    return ops.best_search_candidate(read_table(spark, root, "search_scores"))


def top_features(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The ``k`` most important features of each tree model."""
    return ops.top_features(read_table(spark, root, "feature_importances"), k)


def calibrate_win_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """What each model's win probabilities are worth in games that it was not trained on."""
    return calibrated_probabilities(read_table(spark, root, "model_scores").where("subset = 'test'"))
