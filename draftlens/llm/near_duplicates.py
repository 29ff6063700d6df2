"""Groups of near-duplicate documents by weighted MinHash.

A document is its runs of five words, each weighted by how often it occurs there and how rare it is in the corpus.
Likely copies count as one document there, so a text does not lose weight against its edits by being copied often.
Improved consistent weighted sampling draws runs such that two documents draw the same one with a probability equal
to their weighted Jaccard similarity. Documents that agree on all draws of a band meet in a bucket.

Buckets can be huge, so they are not expanded into pairs of texts. First each bucket compares its most central text with
all others; the exact similarity of the texts decides. Texts that similarities connect are one group from then on, and only
texts of different groups still need comparing. While that joins many texts, one text outside the largest group of each
large bucket meets all others next. Then all texts of different groups that share a bucket are compared, whatever the
bucket's size: summaries of a few numbers rule out the pairs that cannot be similar enough, and the texts of all others decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.llm.hash_sets import hash_set, only_members
from draftlens.llm.tables import NO_ID, corpus_table, document_key, written
from draftlens.llm.words import mixed, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_DRAWS = 12, 3
#: Only in buckets of more texts it saves work to join further groups before all that is left is compared.
SMALL_BUCKET = 16
#: Central texts go on meeting all others while a round joins one in so many of the texts that it looks at.
WORTHWHILE = 100
#: Document frequencies are counted in so many slots. A slot's share of foreign shingles is their number per document
#: over the slots, at any corpus size: only shingles in more than about 0.2 % of all documents stand out.
SLOT_BITS = 18
#: Likely copies draw the same runs, each run with the same chance, for one of so many sets of so many runs.
COPY_SETS, COPY_DRAWS = 4, 2
TABLE_BITS = 16
#: Values that a step of the sampling works on, so that they stay in the processor's cache.
DRAWN_AT_ONCE = 1 << 15
#: Texts whose summaries a task compares with those of as many others, and the numbers in a summary.
BLOCK_TEXTS, SUMMARY_SLOTS = 2_000, 256
#: A task that compares texts keeps the shingles of so many texts of at most so many characters.
KEPT_TEXTS, KEPT_LENGTH = 2000, 10_000


def _random_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sampling's random values r, c and beta as it uses them: r, 1 / r, beta and ln c - r (1 - beta)."""
    draw = np.random.default_rng(11)
    size = 1 << TABLE_BITS
    r, c, beta = draw.gamma(2, 1, size), draw.gamma(2, 1, size), draw.random(size)
    return tuple(values.astype(np.float32) for values in (r, 1 / r, beta, np.log(c) - r * (1 - beta)))


R, PER_R, BETA, SHIFT = _random_tables()
DRAWS = np.random.default_rng(12).integers(1, 2**62, BANDS * BAND_DRAWS, dtype=np.uint64)[:, None] * 2 + 1

COPY_KEYS = np.random.default_rng(13).integers(1, 2**62, COPY_SETS * COPY_DRAWS, dtype=np.uint64) * 2 + 1


def all_shingles(text: str) -> np.ndarray:
    """The runs of five words in the order of the text; a shorter text counts as one run."""
    words = word_hashes(text.encode("utf-8"))
    return shingle_hashes(words, min(SHINGLE_WORDS, max(1, len(words))))


def text_shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of five words, sorted, and their counts."""
    return np.unique(all_shingles(text), return_counts=True)


def slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def copy_slots(shingles: np.ndarray) -> np.ndarray:
    """A slot for each set of runs drawn from a text, the same for most copies with a few edits."""
    # Hashes of runs are spread evenly already, so an odd factor is enough to put them in another order.
    drawn = np.array([(shingles * key).min(initial=2**64 - 1) for key in COPY_KEYS], dtype=np.uint64)
    sets = np.arange(COPY_SETS, dtype=np.uint64)
    for column in drawn.reshape(COPY_SETS, COPY_DRAWS).T:
        sets = mixed(sets * np.uint64(3) + column)
    return slots(sets) + (np.arange(COPY_SETS) << SLOT_BITS)


def slot_sums(docs: DataFrame, size: int, share: Callable[[np.ndarray], tuple[np.ndarray, float]]) -> np.ndarray:
    """Sums over all texts: ``share`` gives the slots that a text's runs add to, each once, and how much."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            for text in batch["text"]:
                at, amount = share(all_shingles(text.as_py() or ""))
                sums[at] += amount
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], names=["slot", "amount"])

    totals = docs.select("text").mapInArrow(add, "slot long, amount double").groupBy("slot").agg(
        F.sum("amount").alias("amount")).toArrow()
    sums = np.zeros(size)
    sums[totals["slot"].to_numpy()] = totals["amount"].to_numpy()
    return sums


def shingle_rarity(docs: DataFrame) -> np.ndarray:
    """For each slot, ln(1 + documents / documents with a shingle of the slot), where likely copies are one document."""
    copies = slot_sums(docs, COPY_SETS << SLOT_BITS, lambda shingles: (copy_slots(shingles), 1.0))

    def held(shingles: np.ndarray) -> tuple[np.ndarray, float]:
        # The last entry counts documents.
        return np.append(np.unique(slots(shingles)), 1 << SLOT_BITS), 1 / copies[copy_slots(shingles)].max()

    holders = np.maximum(slot_sums(docs, (1 << SLOT_BITS) + 1, held), 1)
    # Sums in another order differ in their last digits, which must not change what is drawn.
    return np.log1p(holders[-1] / holders[:-1]).round(4).astype(np.float32)


def draw_bands(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One hash per band of the runs drawn for it."""
    drawn = np.zeros(len(DRAWS), dtype=np.uint64)
    if len(shingles):
        log_weights = np.log(weights).astype(np.float32)
        step = max(1, DRAWN_AT_ONCE // len(shingles))
        for at in range(0, len(DRAWS), step):
            entry = ((shingles * DRAWS[at:at + step]) >> np.uint64(64 - TABLE_BITS)).view(np.int64)
            r, per_r, beta, shift = (table.take(entry, mode="clip") for table in (R, PER_R, BETA, SHIFT))
            level = np.floor(log_weights * per_r + beta)
            best = np.argmin(shift - r * level, axis=1)
            row = np.arange(len(best))
            drawn[at:at + step] = mixed(shingles[best] + mixed(level[row, best].astype(np.int64).view(np.uint64)))
    bands = np.arange(BANDS, dtype=np.uint64)
    for column in drawn.reshape(BANDS, BAND_DRAWS).T:
        bands = mixed(bands * np.uint64(3) + column)
    return bands.view(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two documents given as sorted shingles and weights."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / max(a[1].sum() + b[1].sum() - shared, 1e-9))


def connected(links: DataFrame) -> DataFrame:
    """id and the smallest id that its links lead to, for every id in ``links`` (a, b), a written table."""
    rows = 2 * links.count()
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links", rows)
    groups = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("group"))
    groups = written(groups, "groups", rows)
    while True:
        near = (both.join(groups, both["b"] == groups["id"]).groupBy("a").agg(F.min("group").alias("near")))
        ahead = groups.select(F.col("id").alias("group"), F.col("group").alias("ahead"))
        moved = (groups.join(near, groups["id"] == near["a"]).join(ahead, "group", "left")
                 .select("id", F.least("near", "ahead", "group").alias("group"), F.col("group").alias("before")))
        moved = written(moved, "groups", rows)
        groups = moved.select("id", "group")
        if moved.where(F.col("group") != F.col("before")).isEmpty():
            return groups


def similar_pairs(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray, least: float) -> DataFrame:
    """The pairs (a, b) whose texts are at least so similar. ``texts`` has key, code (a hash of the key) and text."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def weighed(text: str) -> tuple[np.ndarray, np.ndarray]:
            shingles, counts = text_shingles(text)
            return shingles, counts * rarity[slots(shingles)]

        # Members of a large bucket meet many centres, most of them in the same task.
        kept = lru_cache(KEPT_TEXTS)(weighed)
        centre, own = None, None
        for batch in batches:
            alike = []
            for a, a_text, b_text in zip(batch["a"].to_pylist(), batch["a_text"], batch["b_text"], strict=True):
                if a != centre:
                    centre, own = a, weighed(a_text.as_py())
                other = b_text.as_py()
                alike.append(similarity(own, (kept if len(other) <= KEPT_LENGTH else weighed)(other)) >= least)
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    def own_texts(column: str) -> DataFrame:
        needed = hash_set(pairs.select(F.xxhash64(column).alias("code")), "code")
        return only_members(texts, "code", needed).select(F.col("key").alias(column), F.col("text").alias(f"{column}_text"))

    return pairs.join(own_texts("b"), "b").join(own_texts("a"), "a").select("a", "b", "a_text", "b_text").mapInArrow(
        compare, "a long, b long")


def open_buckets(signatures: DataFrame, groups: DataFrame) -> DataFrame:
    """key, bucket, group, n and met for the members of buckets that hold several groups. Each band has its buckets.

    ``n`` is the size of the bucket, ``met`` in how many buckets' places the text meets others. The text that copies
    were made from is like more of them than they are like each other, so it meets most.
    """
    members = signatures.join(groups, "key").select("key", "group", F.explode("bands").alias("bucket"))
    several = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
    members = members.join(several.where("low < high").select("bucket", "n"), "bucket")
    return written(members.withColumn("met", F.sum("n").over(Window.partitionBy("key"))), "buckets")


def central_pairs(buckets: DataFrame, first: bool) -> DataFrame:
    """Pairs (a, b) of one text in each bucket with all texts of other groups there."""
    def most_central(members: DataFrame) -> DataFrame:
        top = F.max(F.struct("met", F.xxhash64("key"), "key", "group")).alias("top")
        return members.groupBy("bucket").agg(top).select("bucket", F.col("top.key").alias("centre"), F.col("top.group").alias("own"))

    centres = most_central(buckets)
    if not first:
        # Its group has met the others already. Those outside it have most left to compare.
        centres = most_central(buckets.join(centres, "bucket").where("group != own").select(*buckets.columns))
    return buckets.join(centres, "bucket").where("group != own").select(F.col("centre").alias("a"), F.col("key").alias("b")).distinct()


def summaries(texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """key, weight and summary of each text. A summary adds up the weights of the runs in each of a few slots.

    What two texts share weighs at most as much as the smaller sums of all slots together.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights, sums = [], []
            for text in batch["text"]:
                shingles, counts = text_shingles(text.as_py())
                own = counts * rarity[slots(shingles)]
                slot = (shingles & np.uint64(SUMMARY_SLOTS - 1)).astype(np.int64)
                weights.append(own.sum())
                # Rounded up, but for empty slots, so that the sums stay upper bounds.
                short = (total := np.bincount(slot, own, SUMMARY_SLOTS)).clip(max=60_000).astype(np.float16)
                short = np.where(total > 60_000, np.float16(np.inf), np.nextafter(short, np.float16(np.inf)))
                sums.append(np.where(total > 0, short, np.float16(0)).tobytes())
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(weights, pa.float64()), pa.array(sums, pa.binary())],
                                             names=["key", "weight", "summary"])

    return texts.mapInArrow(add, "key long, weight double, summary binary")


def remaining_pairs(buckets: DataFrame, texts: DataFrame, rarity: np.ndarray, least: float) -> DataFrame:
    """All pairs (a, b) of different groups in ``buckets`` but those whose summaries show that they are less similar.

    Each bucket is dealt over blocks, and each two of its blocks meet on their own, so the work on one
    bucket spreads over all tasks.
    """
    needed = hash_set(buckets.select(F.xxhash64("key").alias("code")), "code")
    known = written(summaries(only_members(texts, "code", needed).dropDuplicates(["key"]), rarity), "summaries")
    count = F.ceil(F.col("n") / BLOCK_TEXTS)
    blocks = (buckets.join(known, "key").withColumn("count", count).withColumn("block", F.pmod(F.xxhash64("key"), "count"))
              .groupBy("bucket", "count", "block").agg(F.collect_list(F.struct("key", "group", "weight", "summary")).alias("rows")))
    blocks = written(blocks, "blocks")
    place = (int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "bucket", "low", "high")
    low = blocks.select("bucket", F.col("block").alias("low"), F.explode(F.sequence("block", F.col("count") - 1)).alias("high"),
                        F.col("rows").alias("one")).repartition(*place)
    high = blocks.select("bucket", F.explode(F.sequence(F.lit(0).cast("long"), "block")).alias("low"), F.col("block").alias("high"),
                         F.col("rows").alias("other")).repartition(*place)

    def columns(rows: pa.StructScalar) -> tuple[np.ndarray, ...]:
        key, group, weight = (rows.values.field(c).to_numpy() for c in ("key", "group", "weight"))
        sums = np.frombuffer(b"".join(rows.values.field("summary").to_pylist()), dtype=np.float16)
        return key, group, weight, sums.reshape(-1, SUMMARY_SLOTS).astype(np.float32)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other in zip(batch["one"], batch["other"], strict=True):
                keys, groups, weights, sums = columns(one)
                b_keys, b_groups, b_weights, b_sums = columns(other)
                for key, group, weight, own in zip(keys, groups, weights, sums, strict=True):
                    # A lighter text can share no more than its own weight.
                    near = np.flatnonzero((b_groups != group) & (np.minimum(b_weights, weight) * 1.0001 >= least * np.maximum(b_weights, weight)))
                    shared = np.minimum(b_sums[near], own).sum(1) * 1.0001
                    near = near[shared * (1 + least) >= least * (b_weights[near] + weight)]
                    if len(near):
                        b = b_keys[near]
                        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(b, key)), pa.array(np.maximum(b, key))], names=["a", "b"])

    return low.join(high.hint("merge"), ["bucket", "low", "high"]).select("one", "other").mapInArrow(
        compare, "a long, b long").distinct()


def merged_groups(groups: DataFrame, found: DataFrame) -> DataFrame:
    """``groups`` (key, group) after the groups of each found pair (a, b) became one."""
    a, b = (groups.select(F.col("key").alias(c), F.col("group").alias(f"group_{c}")) for c in "ab")
    links = found.join(a, "a").join(b, "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b")).distinct()
    joined = connected(links).select(F.col("id").alias("group"), F.col("group").alias("into"))
    return written(groups.join(joined, "group", "left").select("key", F.coalesce("into", "group").alias("group")), "groups")


def near_duplicate_groups(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """doc_id and group_id, the smallest doc_id of its group, for every row of ``docs``.

    A group holds documents that a chain of similarities of at least ``least`` connects. Equal texts are one group,
    empty and null ones too. A null doc_id counts as the smallest; rows with the same doc_id are one document. Other
    columns are ignored, and an empty table gives an empty one.
    """
    rarity = shingle_rarity(docs)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = []
            for text in batch["text"]:
                shingles, counts = text_shingles(text.as_py() or "")
                bands.append(draw_bands(shingles, counts * rarity[slots(shingles)]))
            ends = np.arange(0, BANDS * len(bands) + 1, BANDS, dtype=np.int32)
            flat = pa.array(np.concatenate(bands) if bands else np.array([], dtype=np.int64))
            yield pa.RecordBatch.from_arrays([batch["key"], batch["digest"], pa.ListArray.from_arrays(ends, flat)],
                                             names=["key", "digest", "bands"])

    keyed = docs.select(document_key(docs).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    signed = written(keyed.select("key", F.unhex(F.md5("text")).alias("digest"), "text")
                     .mapInArrow(sign, "key long, digest binary, bands array<long>"), "signatures")
    firsts = written(signed.groupBy("digest").agg(F.min("key").alias("key"), F.min_by("bands", "key").alias("bands")), "texts")
    groups = written(firsts.select("key", F.col("key").alias("group")).distinct(), "groups")
    signatures = firsts.select("key", "bands")
    buckets = open_buckets(signatures, groups)
    if not buckets.isEmpty():
        members = hash_set(buckets.select(F.xxhash64("key").alias("code")), "code")
        texts = written(only_members(keyed.withColumn("code", F.xxhash64("key")), "code", members), "candidates")
        pairs, more = central_pairs(buckets, first=True), True
        while more:
            found = written(similar_pairs(written(pairs, "pairs"), texts, rarity, least), "similar")
            links = found.count()
            if links:
                groups = merged_groups(groups, found)
                more = links * WORTHWHILE >= buckets.count()
                buckets = open_buckets(signatures, groups)
                pairs = central_pairs(buckets.where(F.col("n") > SMALL_BUCKET), first=False)
            else:
                more = False
        found = written(similar_pairs(written(remaining_pairs(buckets, texts, rarity, least), "pairs"), texts, rarity, least), "similar")
        if not found.isEmpty():
            groups = merged_groups(groups, found)

    named = signed.select("key", "digest").join(firsts.select("digest", F.col("key").alias("first")), "digest")
    named = named.join(groups.select(F.col("key").alias("first"), "group"), "first")
    return named.select(F.nullif("key", F.lit(NO_ID)).alias("doc_id"), F.nullif("group", F.lit(NO_ID)).alias("group_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are copies or near copies of each other."""
    return near_duplicate_groups(corpus_table(spark, root, "documents"))
