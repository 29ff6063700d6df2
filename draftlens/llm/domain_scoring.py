"""Cross-entropy difference: how much more a text reads like a target corpus than like the background.

Two bigram models with one vocabulary and the same smoothing are counted over all target and all background texts.
A text's score is its loss per word under the target model less that under the background model, so low scores
read like the target. A text's own words are taken out of the model that it helped to count.

The models hold every word and word pair of both corpora, so no machine holds a whole model. Only words that occur once
in all texts count as one unknown word: nothing else is known of them, but their share tells the corpora apart. Texts are dealt into parts. Each part
sends the counts of its distinct words and pairs to the buckets that these belong to, and each bucket sends the sums
over all parts back to the parts that asked. However frequent a pair is, a part sends it once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.tables import corpus_table
from draftlens.llm.words import mixed, word_hashes

#: Texts are dealt into parts of about so many bytes, and into so many parts at least. There are as many buckets.
PART_BYTES, LEAST_PARTS = 16 << 20, 64
#: The mark before a text's first word. Keys of words are even, those of pairs odd.
BEGIN, PAIR = np.uint64(0), np.uint64(1)
#: The weight of a word's overall frequency beside the pairs seen, in words.
PRIOR_WORDS = 20.0


@dataclass(frozen=True)
class Part:
    """The texts of one part. ``keys`` are its distinct words and pairs in order.

    ``before``, ``word`` and ``pair`` give the places in ``keys`` for each running word, ``text`` that of its text.
    """

    doc_ids: pa.ChunkedArray
    is_target: np.ndarray
    keys: np.ndarray
    begins: np.ndarray
    before: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    text: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table) -> Part:
        texts, named = rows.filter(pc.invert(rows["names_target"])), rows.filter(rows["names_target"])
        is_target = pc.is_in(texts["doc_id"], value_set=named["doc_id"].combine_chunks())
        own = [word_hashes((text.as_py() or "").encode("utf-8")) for text in texts["text"]]
        lengths = np.array([len(words) + 1 for words in own], dtype=np.int64)
        begins = np.cumsum(lengths) - lengths
        words = np.concatenate([np.zeros(0, dtype=np.uint64), *(x for words in own for x in ([BEGIN], words & ~PAIR))])
        words = words.astype(np.uint64)
        follows = np.ones(len(words), dtype=bool)
        follows[begins] = False
        at = np.flatnonzero(follows)
        pairs = mixed(mixed(words[at - 1]) + words[at]) | PAIR
        keys, place = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        return cls(texts["doc_id"], is_target.to_numpy().astype(bool), keys, place[begins], place[at - 1], place[at],
                   place[len(words):], np.repeat(np.arange(len(own)), lengths - 1))

    def counts(self, of_target: bool) -> np.ndarray:
        """How often each key occurs in the texts of one corpus."""
        chosen = self.is_target == of_target
        running = chosen[self.text]
        return np.bincount(np.concatenate([self.begins[chosen], self.word[running], self.pair[running]]),
                           minlength=len(self.keys))

    def losses(self, counts: np.ndarray, of_target: bool, once: np.ndarray, total: int, unknown: int, both: int,
               distinct: int) -> np.ndarray:
        """Each text's mean loss per word in nats under the model of one corpus.

        The corpus has ``total`` running words, ``unknown`` of which occur nowhere else; ``once`` marks their keys.

        Word frequencies are brought to the size of both corpora before they are smoothed. Else a word that neither
        has would be likelier in the smaller one.
        """
        own = (self.is_target == of_target)[self.text]
        pair = np.maximum(counts[self.pair] - own, 0)
        alone = np.maximum(np.where(once[self.word], unknown, counts[self.word]) - own, 0) / np.maximum(total - own, 1)
        alone = (alone * both + 1) / (both + distinct)
        context = np.maximum(counts[self.before] - own, pair)
        loss = -np.log((pair + PRIOR_WORDS * alone) / (context + PRIOR_WORDS))
        return np.bincount(self.text, loss, len(self.is_target)) / np.maximum(self.n_words(), 1)

    def n_words(self) -> np.ndarray:
        return np.bincount(self.text, minlength=len(self.is_target))


def bucket_ends(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's share of the sorted keys ends, after a zero."""
    firsts = np.array([(i << 64) // buckets for i in range(1, buckets)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, firsts), [len(keys)]])


def packed(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs, compressed, after the number of these bytes."""
    kind = np.min_scalar_type(int(counts.max(initial=0)))
    return bytes([kind.itemsize]) + pa.compress(counts.astype(kind).tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[1:], n * data[0], "zstd"), dtype=f"u{data[0]}").astype(np.int64)


def sum_bucket(asked: pa.Table) -> pa.Table:
    """For each part that asked, the sums over all parts in the order of its keys, and the sizes of the bucket."""
    own = [np.frombuffer(keys.as_py(), dtype=np.uint64) for keys in asked["keys"]]
    keys, place = np.unique(np.concatenate(own), return_inverse=True)
    sums = [np.bincount(place, np.concatenate([unpacked(data.as_py(), len(k)) for data, k in zip(asked[c], own, strict=True)]),
                        len(keys)).astype(np.int64) for c in ("target", "background")]
    is_word = (keys & PAIR == 0) & (keys != BEGIN)
    is_once = is_word & (sums[0] + sums[1] == 1)
    sizes = [int((is_word & ~is_once).sum()), *(int(s[chosen].sum()) for chosen in (is_word, is_once) for s in sums)]
    places = np.split(place, np.cumsum([len(k) for k in own])[:-1])
    target, background = (pa.array([packed(s[at]) for at in places], pa.binary()) for s in sums)
    return pa.table({"part": asked["part"], "bucket": asked["bucket"], "target": target, "background": background,
                     "sizes": pa.array([sizes] * len(own), pa.list_(pa.int64()))})


def score_by_domain(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """doc_id, is_target, n_words, target_loss, background_loss and score for every row of ``docs``.

    The documents named in ``target_ids`` (doc_id) are the target corpus, all others the background. A null or empty
    text has no words and scores 0. Repeated rows count and are scored as often as they occur.
    """
    id_type = dict(docs.dtypes)["doc_id"]
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(LEAST_PARTS, size // PART_BYTES + 1)
    named = target_ids.where("doc_id IS NOT NULL").select(F.col("doc_id").cast(id_type), F.lit(None).cast("string").alias("text"),
                                                          F.lit(True).alias("names_target"))
    # Rows without an id are dealt by their text. Both steps below read the same exchange.
    dealt_by = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    rows = (docs.select("doc_id", "text", F.lit(False).alias("names_target")).union(named)
            .withColumn("part", F.pmod(dealt_by, F.lit(parts))).repartition(parts, "part"))

    def ask(key: tuple, own: pa.Table) -> pa.Table:
        part = Part.read(own)
        ends = bucket_ends(part.keys, parts)
        target, background = part.counts(True), part.counts(False)
        shares = [slice(a, b) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pa.table({"part": pa.array([key[0].as_py()] * parts, pa.int64()), "bucket": pa.array(range(parts), pa.int64()),
                         "keys": pa.array([part.keys[s].tobytes() for s in shares], pa.binary()),
                         "target": pa.array([packed(target[s]) for s in shares], pa.binary()),
                         "background": pa.array([packed(background[s]) for s in shares], pa.binary())})

    def score(own: pa.Table, sums: pa.Table) -> pa.Table:
        part, sums = Part.read(own), sums.sort_by("bucket")
        lengths = np.diff(bucket_ends(part.keys, parts)).tolist()
        distinct, *totals = np.array(sums["sizes"].to_pylist()).sum(0).tolist()
        counts = [np.concatenate([unpacked(data.as_py(), n) for data, n in zip(sums[c], lengths, strict=True)])
                  for c in ("target", "background")]
        once = counts[0] + counts[1] == 1
        target, background = (part.losses(counts[i], i == 0, once, totals[i], totals[2 + i], totals[0] + totals[1], distinct + 1)
                              for i in (0, 1))
        return pa.table({"doc_id": part.doc_ids, "is_target": part.is_target, "n_words": part.n_words(),
                         "target_loss": target, "background_loss": background, "score": target - background})

    sums = (rows.groupBy("part").applyInArrow(ask, "part long, bucket long, keys binary, target binary, background binary")
            .groupBy("bucket").applyInArrow(
                sum_bucket, "part long, bucket long, target binary, background binary, sizes array<long>"))
    return rows.groupBy("part").cogroup(sums.groupBy("part")).applyInArrow(
        score, f"doc_id {id_type}, is_target boolean, n_words long, target_loss double, background_loss double, score double")


def document_domain_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by how much they read like those labelled as good."""
    good = corpus_table(spark, root, "labels").where("quality = 1")
    return score_by_domain(corpus_table(spark, root, "documents"), good)
