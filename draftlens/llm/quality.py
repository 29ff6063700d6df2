"""A text quality classifier learnt from trusted good texts and unlabelled web text.

Nobody needs to collect bad texts: the unlabelled ones hold good and bad in a proportion, the class prior, that is
estimated. The risk of calling an unlabelled text bad, less the part of it that good texts explain, estimates the
risk on bad texts. That part cannot be negative, so training steps back wherever the estimate is.

Training reads all texts: their features are written once, and each step sums over them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.tables import corpus_table, written
from draftlens.llm.words import shingle_hashes, word_hashes

FOLDS, HELD_OUT_FOLD = 3, 1
#: Features count up to so many standard deviations.
WIDEST = 4
#: Newton steps, how often one is halved, the gain that ends them, and the weight of large weights in the risk.
STEPS, HALVINGS, LEAST_GAIN, DECAY = 12, 5, 1e-5, 0.03
#: Margins are counted in so many bins between these bounds.
MARGINS, BINS = 15, 3_000
#: A share measured on n texts is off by more than this over the root of n in one of twenty cases.
DOUBT = np.sqrt(np.log(40) / 2)
MARKS = np.array([b for b in range(33, 127) if not chr(b).isalnum()])


def text_features(text: str) -> np.ndarray:
    """Numbers that describe how a text is written, not what it says."""
    data = text.encode("utf-8")
    found = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    size = max(1, len(data))
    words = word_hashes(data)
    n = max(1, len(words))
    pairs = shingle_hashes(words, 2)
    _, repeats = np.unique(words, return_counts=True)
    lines = data.split(b"\n")
    letters = max(1, found[65:91].sum() + found[97:123].sum())
    spread = len(repeats) / n ** 0.8 if len(words) else 0
    return np.concatenate([np.sqrt(found[MARKS] / n), [
        found[65:91].sum() / letters, np.sqrt(found[48:58].sum() / size), found[128:].sum() / size, found[10] / n,
        np.log1p(len(words)), (size - found[32] - found[10]) / n / 10, len(repeats) / n, spread,
        (repeats.max() if len(words) else 0) / n, len(np.unique(pairs)) / max(1, len(pairs)),
        len(set(lines)) / len(lines), np.log1p(len(lines)), float(not len(words)),
    ]]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over standardised features and their squares."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def terms(self, features: np.ndarray) -> np.ndarray:
        """What the weights belong to: a constant, each feature and its square, so that either extreme can count."""
        x = np.clip((features - self.mean) / self.scale, -WIDEST, WIDEST)
        return np.hstack([np.ones((len(x), 1)), x, x * x / WIDEST])

    def margins(self, features: np.ndarray) -> np.ndarray:
        return self.terms(features) @ self.weights

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability that each text is a good one."""
        return 1 / (1 + np.exp(-np.clip(self.margins(features), -30, 30)))


def fold(doc_id: str = "doc_id") -> Column:
    """The fold of a row, from a checksum of its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(FOLDS))


def training_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """trusted and features: texts labelled good outside the held-out fold, and all texts without any label."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t.as_py() or "") for t in batch["text"]]
            ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            flat = pa.array(np.concatenate(rows) if rows else np.array([], dtype=np.float32))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(ends, flat)], names=["doc_id", "features"])

    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min((F.col("quality") == 1) & (fold() != HELD_OUT_FOLD)).alias("trusted"))
    # The features are narrow, so the texts themselves need not meet the labels.
    described = docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {dict(docs.dtypes)['doc_id']}, features array<float>")
    return described.join(known, "doc_id", "left").where("trusted IS NULL OR trusted").select(
        F.coalesce("trusted", F.lit(False)).alias("trusted"), "features")


def summed(rows: DataFrame, part: Callable[[np.ndarray, bool], np.ndarray]) -> np.ndarray:
    """The sums over all unlabelled texts, then over all trusted ones, of what ``part`` gives for the features of some."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [0, 0]
        for batch in batches:
            if batch.num_rows:
                features = batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1)
                trusted = batch["trusted"].to_numpy(zero_copy_only=False)
                sums = [total + part(features[trusted == kind], kind) for kind, total in zip((False, True), sums, strict=True)]
        if not isinstance(sums[0], int):
            flat = np.concatenate(sums)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["at", "amount"])

    totals = rows.mapInArrow(add, "at long, amount double").groupBy("at").agg(F.sum("amount").alias("amount")).toArrow()
    return totals["amount"].to_numpy()[np.argsort(totals["at"].to_numpy())]


def fit(rows: DataFrame, start: QualityModel, prior: float) -> QualityModel:
    """Minimise the non-negative positive-unlabelled risk under the logistic loss by Newton's method.

    Each step sums losses and slopes over all texts. A step that makes the estimated risk on bad texts negative, or the
    whole risk larger, is halved.
    """
    width = len(start.weights)

    def risks(model: QualityModel) -> tuple[float, float, np.ndarray, np.ndarray]:
        """The risk, its part on bad texts, its slope and its curvature."""
        def part(features: np.ndarray, trusted: bool) -> np.ndarray:
            terms = model.terms(features)
            margin = terms @ model.weights
            count = [len(margin), np.logaddexp(0, margin).sum(), np.logaddexp(0, -margin).sum()]
            if trusted:
                return np.concatenate([count, terms.sum(0)])
            chance = 1 / (1 + np.exp(-margin))
            return np.concatenate([count, chance @ terms, ((terms.T * (chance * (1 - chance))) @ terms).ravel()])

        web, good = np.split(summed(rows, part), [3 + width + width * width])
        web, good = web / web[0], good / good[0]
        bad = web[1] - prior * good[1]
        slope = web[3:3 + width] - prior * good[3:] + DECAY * model.weights
        curve = web[3 + width:].reshape(width, width) + DECAY * np.eye(width)
        return prior * good[2] + bad + DECAY / 2 * model.weights @ model.weights, bad, slope, curve

    best, (least, _, slope, curve) = start, risks(start)
    for _ in range(STEPS):
        step = np.linalg.solve(curve, slope)
        for _ in range(HALVINGS):
            model = replace(best, weights=best.weights - step)
            risk, bad, slope, curve = risks(model)
            if bad >= 0 and risk <= least:
                break
            step = step / 2
        else:
            break
        gain, best, least = least - risk, model, risk
        if gain < LEAST_GAIN:
            break
    return best


def class_prior(rows: DataFrame, model: QualityModel) -> float:
    """The share of good texts among the unlabelled ones, from how both kinds score.

    Above any margin, good texts alone make up the share times as many of the unlabelled texts as of the trusted ones.
    Where the fewest bad ones join them, the ratio of the two comes closest to the share. The margin is
    the one with the smallest upper bound of the ratio, since few texts give an uncertain one.
    """
    def part(features: np.ndarray, trusted: bool) -> np.ndarray:
        return np.histogram(np.clip(model.margins(features), -MARGINS, MARGINS), BINS, (-MARGINS, MARGINS))[0].astype(float)

    web, good = (np.cumsum(counts[::-1]) for counts in np.split(summed(rows, part), 2))
    doubt = (web[-1] ** -0.5 + good[-1] ** -0.5) * DOUBT
    web, good = (counts[good > 0] / counts[-1] for counts in (web, good))
    return float(np.clip((web / good)[np.argmin((web + doubt) / good)], 0.02, 0.98))


def train(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> QualityModel:
    """Fit on all texts labelled good outside the held-out fold and all texts without any label.

    The prior, the share of good texts among the unlabelled ones, is estimated from these texts unless it is given.
    Without a trusted text or an unlabelled one there is nothing to learn, and every text scores 0.5. A null text counts
    as empty, repeated rows count as often as they are there, and a document with several labels is trusted if all are good.
    """
    rows = written(training_features(docs, labels), "quality-features")
    width = len(text_features(""))
    sums = summed(rows, lambda x, _: np.concatenate([[len(x)], x.sum(0, dtype=float), np.square(x, dtype=float).sum(0)]))
    blank = QualityModel(np.zeros(width), np.ones(width), np.zeros(2 * width + 1))
    if not len(sums) or not sums[0] or not sums[2 * width + 1]:
        return blank
    mean, square = sums[1:width + 1] / sums[0], sums[width + 1:2 * width + 1] / sums[0]
    blank = replace(blank, mean=mean, scale=np.sqrt(np.maximum(square - mean ** 2, 0)) + 1e-3)
    if prior is None:
        prior = class_prior(rows, fit(rows, blank, 0.5))
    return fit(rows, blank, prior)


def score_texts(docs: DataFrame, model: QualityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and score, the probability that the text is good, for every row.

    A null text counts as empty. A column named score is replaced if it is kept.
    """
    kept = [c for c in keep if c != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                features = np.stack([text_features(t.as_py() or "") for t in batch["text"]])
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(model.scores(features), pa.float64())],
                                                 names=[*kept, "score"])

    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in kept), "score double"])
    return docs.select(*{*kept, "text"}).mapInArrow(score, schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a classifier fitted outside the held-out fold."""
    docs = corpus_table(spark, root, "documents")
    scored = score_texts(docs, train(docs, corpus_table(spark, root, "labels")))
    return scored.select("doc_id", F.coalesce(fold() == HELD_OUT_FOLD, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
