"""Mining of phrases whose words stand together more often than their own frequencies suggest.

Phrases are counted as fingerprints, not as text: hashes of all runs of words come from prefix sums over whole blocks of
documents, and the shuffle adds up counts per fingerprint with a pointer to one document that holds it. Runs grow by one
word at a time, and a run is only counted if both shorter runs in it may be frequent, so rare ones cost little.

Only frequent fingerprints get their text, read at their pointers. Each fingerprint also carries the least and greatest
value of a second hash. Where these differ, two phrases share the fingerprint, and their occurrences are counted again
by their text. Counts are therefore exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.llm.hash_sets import hash_set, in_set
from draftlens.llm.tables import corpus_table, document_key, written
from draftlens.llm.words import LETTERS, mixed, run_hashes

LONGEST = 3
LEAST_COUNT = 10
#: A phrase is part of a longer one if that makes up so many per cent of its occurrences.
PART_PERCENT = 50
PHRASES_PER_LANGUAGE = 2000
NO_LANGUAGE = "und"

#: What a byte is: part of a word (0), white space between words (1) or the end of a piece (2).
KINDS = np.zeros(256, dtype=np.int8)
KINDS[[0x20, 0x09]] = 1
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
LOWER = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))
OTHER_LETTERS = mixed(LETTERS)

#: Texts hashed together, in bytes, and word runs that a task gathers before it adds them up.
BLOCK_BYTES = 1 << 20
GATHERED_RUNS = 1 << 21

COUNTED = "fingerprint long, n long, low long, high long, doc long"


class Block:
    """Words of several texts and the fingerprints of their runs."""

    def __init__(self, texts: Sequence[bytes], languages: Sequence[str], bits: int):
        self.data = b"\n".join(texts).translate(LOWER)
        letters = np.frombuffer(self.data, dtype=np.uint8)
        kinds = np.full(len(letters) + 2, 2, dtype=np.int8)
        kinds[1:-1] = KINDS[letters]
        edges = np.diff((kinds == 0).astype(np.int8))
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.pieces = np.cumsum(kinds[1:-1] == 2)[self.starts] if len(letters) else self.starts
        ends_of_texts = np.cumsum([len(text) + 1 for text in texts])
        self.texts = np.searchsorted(ends_of_texts, self.starts, side="right")
        self.seeds = np.array([language_seed(language) for language in languages], dtype=np.uint64)
        self.words = [run_hashes(table[letters], self.starts, self.ends) for table in (LETTERS, OTHER_LETTERS)]
        self.shift = np.uint64(64 - bits)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, fingerprint and second hash of each run of ``size`` words within a piece."""
        first = np.arange(max(0, len(self.starts) - size + 1))
        first = first[self.pieces[first] == self.pieces[first + size - 1]]
        seeds = self.seeds[self.texts[first]]
        one, other = (run_hashes(words, first, first + size) for words in self.words)
        return first, mixed(one ^ seeds) >> self.shift, (other ^ seeds) >> np.uint64(32)

    def phrase(self, first: int, size: int) -> str:
        words = (self.data[self.starts[i]:self.ends[i]] for i in range(first, first + size))
        return b" ".join(words).decode("utf-8")


@lru_cache(maxsize=10_000)
def language_seed(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode("utf-8"), digest_size=8).digest(), "little")


def blocks(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple[Block, np.ndarray, list[str]]]:
    """Blocks of texts with their documents' keys and languages."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64) // BLOCK_BYTES
        firsts = np.flatnonzero(np.diff(sizes, prepend=-1))
        for a, b in zip(firsts, [*firsts[1:], batch.num_rows], strict=True):
            part = batch.slice(a, b - a)
            languages = part["lang"].to_pylist()
            yield Block(part["text"].to_pylist(), languages, bits), part["doc"].to_numpy(), languages


def added_up(fingerprints: np.ndarray, others: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    """One row per fingerprint: its count, least and greatest second hash, and smallest document."""
    order = np.argsort(fingerprints)
    fingerprints, others, docs = fingerprints[order], others[order], docs[order]
    firsts = np.flatnonzero(np.concatenate([[True], fingerprints[1:] != fingerprints[:-1]]))
    others = others.view(np.int64)
    columns = (fingerprints[firsts].view(np.int64), np.diff(firsts, append=len(order)),
               np.minimum.reduceat(others, firsts), np.maximum.reduceat(others, firsts),
               np.minimum.reduceat(docs, firsts))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["fingerprint", "n", "low", "high", "doc"])


def frequent_runs(texts: DataFrame, size: int, least: int, parts: np.ndarray | None, bits: int) -> DataFrame:
    """Fingerprints of runs of ``size`` words that occur ``least`` times; ``parts`` holds all frequent shorter runs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, n = [], 0
        for block, keys, _ in blocks(batches, bits):
            first, fingerprints, others = block.runs(size)
            if parts is not None:
                known = np.zeros(len(block.starts) + 1, dtype=bool)
                shorter, own, _ = block.runs(size - 1)
                known[shorter] = in_set(parts, own, bits)
                may_be = known[first] & known[first + 1]
                first, fingerprints, others = first[may_be], fingerprints[may_be], others[may_be]
            if len(first):
                gathered.append((fingerprints, others, keys[block.texts[first]]))
                n += len(first)
            if n >= GATHERED_RUNS:
                yield added_up(*map(np.concatenate, zip(*gathered, strict=True)))
                gathered, n = [], 0
        if gathered:
            yield added_up(*map(np.concatenate, zip(*gathered, strict=True)))

    return texts.mapInArrow(count, COUNTED).groupBy("fingerprint").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.min("doc").alias("doc"),
    ).where(F.col("n") >= least).withColumn("size", F.lit(size))


PHRASES = "lang string, phrase string, size int, n long"


def texts_of_runs(texts: DataFrame, runs: DataFrame, bits: int) -> DataFrame:
    """lang, phrase, size and n of runs (fingerprint, low, size, n, doc), read from the documents they point to."""
    wanted = runs.groupBy(F.col("doc").alias("holder")).agg(
        F.collect_list(F.struct("fingerprint", "low", "size", "n")).alias("runs"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, language, own in zip(batch["text"], batch["lang"].to_pylist(), batch["runs"], strict=True):
                block = Block([text.as_py()], [language], bits)
                fields = {f: own.values.field(f).to_numpy(zero_copy_only=False) for f in ("fingerprint", "low", "size", "n")}
                for size in np.unique(fields["size"]).tolist():
                    first, fingerprints, others = block.runs(size)
                    here = np.flatnonzero(fields["size"] == size)
                    _, at, which = np.intersect1d(fingerprints.view(np.int64), fields["fingerprint"][here],
                                                  return_indices=True)
                    same = others[at].view(np.int64) == fields["low"][here][which]
                    rows += [(language, block.phrase(first[i], size), size, n)
                             for i, n in zip(at[same], fields["n"][here][which][same].tolist(), strict=True)]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = pa.string(), pa.string(), pa.int32(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["lang", "phrase", "size", "n"])

    held = texts.join(wanted, texts["doc"] == wanted["holder"]).select("text", "lang", "runs")
    # Documents with the same key may each hold the phrase.
    return held.mapInArrow(read, PHRASES).distinct()


def recounted(texts: DataFrame, runs: DataFrame, least: int, bits: int) -> DataFrame:
    """Phrases whose fingerprints are among ``runs`` (fingerprint, size), counted by their text."""
    shared = hash_set(runs, "fingerprint", bits)
    sizes = [row[0] for row in runs.select("size").distinct().collect()]

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, languages in blocks(batches, bits):
            for size in sizes:
                first, fingerprints, _ = block.runs(size)
                hit = in_set(shared, fingerprints, bits)
                first, fingerprints = first[hit], fingerprints[hit]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(fingerprints.view(np.int64)), pa.array([languages[i] for i in block.texts[first]], pa.string()),
                     pa.array([block.phrase(i, size) for i in first], pa.string()),
                     pa.array(np.full(len(first), size, dtype=np.int32))], names=["fingerprint", "lang", "phrase", "size"])

    spelled = texts.mapInArrow(spell, "fingerprint long, lang string, phrase string, size int")
    counted = spelled.groupBy("fingerprint", "lang", "phrase", "size").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= least).join(runs.select("fingerprint", "size"), ["fingerprint", "size"],
                                                   "left_semi").select("lang", "phrase", "size", "n")


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, bits: int = 64) -> DataFrame:
    """lang, phrase, size and n of all phrases of up to ``longest`` words that occur ``least`` times in a language.

    Null texts are empty, and null languages are ``und``. Repeated rows count as often as they are there; other columns
    than doc_id, text and lang are ignored. Without any frequent phrase the result is empty. ``bits`` is the length of
    fingerprints.
    """
    texts = docs.select(document_key(docs).alias("doc"), F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                        F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    levels, parts = [], None
    for size in range(1, longest + 1):
        levels.append(written(frequent_runs(texts, size, least, parts, bits), f"runs-{size}"))
        parts = hash_set(levels[-1], "fingerprint", bits)
    runs = reduce(DataFrame.union, levels)
    phrases = texts_of_runs(texts, runs.where("low = high"), bits)
    shared = runs.where("low != high")
    return phrases if shared.isEmpty() else phrases.union(recounted(texts, shared, least, bits))


def scored_phrases(phrases: DataFrame) -> DataFrame:
    """lang, phrase, size, a, l, r and score of all phrases of two or more words.

    ``a`` counts the phrase. Cut after some word it has two parts, which occur ``l`` and ``r`` times, and the score
    floor(1,000,000 a a / (l r)); the cut with the lowest score counts, the first of several.
    """
    whole = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("head", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("tail", F.expr("substring(phrase, char_length(head) + 2)"))
    left = phrases.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    # Up to 10**16 occurrences of a phrase the products fit into 38 digits.
    score = F.expr("cast(a AS decimal(16)) * cast(a AS decimal(16)) * 1000000 "
                   "div (cast(l AS decimal(19)) * cast(r AS decimal(19)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return (cuts.join(left, ["lang", "head"]).join(right, ["lang", "tail"]).groupBy("lang", "phrase", "size", "a")
            .agg(lowest).select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score"))


def without_parts(scored: DataFrame, percent: int = PART_PERCENT) -> DataFrame:
    """Drop phrases that stand within a longer one in at least so many per cent of their occurrences."""
    inner = F.expr("""flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1),
                      i -> array_join(slice(split(phrase, ' '), i, n), ' '))))""")
    longer = (scored.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("held")))
    return scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("held").isNull() | (F.col("held") * 100 < F.col("a") * percent)).drop("held")


def best_phrases(scored: DataFrame, n: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The first ``n`` phrases of each language by score, count and text, with their rank."""
    order = F.desc("score"), F.desc("a"), "phrase"
    # A language's first phrases are among the first ones of its shares, so no task sorts a whole language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    first = scored.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= n)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= n)


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    docs = corpus_table(spark, root, "documents")
    phrases = written(frequent_phrases(docs), "phrases")
    words = docs.groupBy(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang")).agg(
        F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09.,;:!?\x0A-\x0D]+"))).alias("n"))
    best = best_phrases(without_parts(scored_phrases(phrases)))
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
