"""Removal of long passages that an earlier document holds too.

Every window of thirteen words is an edge of the corpus's word graph. A window's anchor is the five-word run in it with
the smallest hash, so equal windows have equal anchors, and consecutive windows mostly share theirs. Such a stretch of
windows is a path, and a join with its earliest holder settles all its windows in every later document. Only where the
documents with an anchor differ in their paths, at the ends of repeated passages and around edits, does the graph branch.
There the earliest holder of each path looks up its windows one by one.

The documents then read, at the coordinates that come back, whether their own words are what the joins found to be
repeated, and remove them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.hash_sets import hash_set, in_set, only_members
from draftlens.llm.tables import corpus_table, document_key, written
from draftlens.llm.words import LETTERS, mixed, run_hashes, word_bounds

WINDOW_WORDS, ANCHOR_WORDS = 13, 5
#: Texts looked at together, in bytes, and paths that a task gathers before it adds them up.
BLOCK_BYTES = 1 << 19
GATHERED_PATHS = 1 << 18
#: Texts that are cleaned together.
CLEANED_ROWS = 500
#: The part of an anchor's hash that counts; anchors only say where to look closer, and short numbers travel lighter.
ANCHOR_BITS = np.uint64(2**64 - 2**24)
#: A second hash of the same words, independent of the first.
OTHER_LETTERS = mixed(LETTERS)


class Block:
    """The windows of several texts, and the paths that they form."""

    def __init__(self, texts: list[bytes], window: int):
        data = b"\n".join(texts)
        letters = np.frombuffer(data, dtype=np.uint8)
        starts, ends = word_bounds(data)
        self.words, self.others = (run_hashes(table[letters], starts, ends) for table in (LETTERS, OTHER_LETTERS))
        bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        #: The first word of each text.
        self.firsts = np.searchsorted(starts, bounds[:-1])
        text = np.searchsorted(bounds, starts, side="right") - 1
        at = np.arange(max(0, len(starts) - window + 1))
        size = min(ANCHOR_WORDS, window)
        anchors = run_hashes(self.words, np.arange(max(0, len(starts) - size + 1)), np.arange(size, max(size, len(starts) + 1)))
        if len(at):
            place = at + np.lib.stride_tricks.sliding_window_view(anchors, window - size + 1).argmin(axis=1)
        else:
            place = at
        whole = text[at] == text[at + window - 1]
        at, place = at[whole], place[whole]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (place[1:] != place[:-1]) | (at[1:] != at[:-1] + 1)
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(at))[:len(heads)] - 1
        #: First word and word after the last one, text and anchor of each path.
        self.begin, self.end = at[heads], at[tails] + window
        self.text, self.anchor, self.window = text[self.begin], anchors[place[heads]], window

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two hashes of the words of each stretch; they depend on its length too."""
        length = mixed((end - begin).astype(np.uint64))
        one, other = (run_hashes(words, begin, end) for words in (self.words, self.others))
        return one ^ length, other ^ length


def blocks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[Block, np.ndarray]]:
    """Blocks of texts with the keys of their documents."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64) // BLOCK_BYTES
        firsts = np.flatnonzero(np.diff(sizes, prepend=-1))
        for a, b in zip(firsts, [*firsts[1:], batch.num_rows], strict=True):
            part = batch.slice(a, b - a)
            yield Block(part["text"].to_pylist(), window), part["key"].to_numpy()


def shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Anchors that several documents hold, and whether their paths differ there."""
    def add(gathered: list[tuple]) -> pa.RecordBatch:
        anchor, path, key = map(np.concatenate, zip(*gathered, strict=True))
        order = np.argsort(anchor)
        anchor, path, key = anchor[order].view(np.int64), path[order].view(np.int64), key[order]
        firsts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        columns = [anchor[firsts], *(f.reduceat(x, firsts) for x in (key, path) for f in (np.minimum, np.maximum))]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "first", "last", "low", "high"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, n = [], 0
        for block, keys in blocks(batches, window):
            if len(block.begin):
                path, _ = block.hashes(block.begin, block.end)
                gathered.append((block.anchor & ANCHOR_BITS, path >> np.uint64(16), keys[block.text]))
                n += len(block.begin)
            if n >= GATHERED_PATHS:
                yield add(gathered)
                gathered, n = [], 0
        if gathered:
            yield add(gathered)

    held = texts.mapInArrow(gather, "anchor long, first long, last long, low long, high long").groupBy("anchor").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("low").alias("low"), F.max("high").alias("high"))
    return held.where("first < last").select("anchor", (F.col("low") != F.col("high")).alias("branches"))


def holder_codes(paths: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """A number for a path in a document, as ``held_code`` has it."""
    return paths ^ (keys.view(np.uint64) << np.uint64(40))


def held_code() -> Column:
    return F.col("one").bitwiseXOR(F.shiftleft("first", 40))


def stretch_rows(block: Block, keys: np.ndarray, text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    one, other = block.hashes(begin, end)
    columns = (one.view(np.int64), (other >> np.uint64(32)).astype(np.uint32).view(np.int32), keys[text],
               (begin - block.firsts[text]).astype(np.int32), (end - begin).astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["one", "other", "key", "begin", "size"])


STRETCH = "one long, other int, key long, begin int, size int"


def holders(stretches: DataFrame) -> DataFrame:
    """The first and the last document that holds each stretch."""
    return stretches.groupBy("one", "other").agg(F.min("key").alias("first"), F.max("key").alias("last"))


def held_before(stretches: DataFrame, held: DataFrame) -> DataFrame:
    """The stretches that a document with a smaller key holds too."""
    several = held.where("first < last").select("one", "other", "first")
    return stretches.join(several, ["one", "other"]).where("key > first").select(
        "key", "begin", "size", F.shiftright("one", 32).cast("int").alias("hash"))


def repeated_stretches(texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """key and ``stretches``: runs of words of a document that also stand in a document with a smaller key.

    Each stretch has its first word, its number of words and their hash. Together they cover exactly the windows that
    start in an earlier document too.
    """
    anchors = written(shared_anchors(texts, window), "anchors")
    shared, branching = hash_set(anchors, "anchor"), hash_set(anchors.where("branches"), "anchor")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, keys in blocks(batches, window):
            near = in_set(shared, block.anchor)
            yield stretch_rows(block, keys, block.text[near], block.begin[near], block.end[near])

    # Reading the texts again takes less room than keeping these rows.
    paths = texts.mapInArrow(whole, STRETCH)
    held = written(holders(paths), "paths")
    first = hash_set(held.select(held_code().alias("code")), "code")

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, keys in blocks(batches, window):
            near = np.flatnonzero(in_set(branching, block.anchor))
            path, _ = block.hashes(block.begin[near], block.end[near])
            near = near[in_set(first, holder_codes(path, keys[block.text[near]]))]
            count = block.end[near] - block.begin[near] - window + 1
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            begin = np.repeat(block.begin[near], count) + step
            yield stretch_rows(block, keys, np.repeat(block.text[near], count), begin, begin + window)

    windows = texts.mapInArrow(single, STRETCH)
    repeated = held_before(paths, held).union(held_before(windows, holders(windows)))
    return repeated.groupBy("key").agg(F.collect_list(F.struct("begin", "size", "hash")).alias("stretches"))


def covered_words(data: bytes, begin: np.ndarray, size: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first byte of each word, and the first and last word (exclusive) of each run that the stretches cover.

    A stretch counts if the words at its place have its hash, of which the upper half is given.
    """
    starts, ends = word_bounds(data)
    end = begin.astype(np.int64) + size
    fits = end <= len(starts)
    begin, end, hashes = begin[fits].astype(np.int64), end[fits], hashes[fits]
    change = np.zeros(len(starts) + 1, dtype=np.int64)
    if len(begin):
        words = run_hashes(LETTERS[np.frombuffer(data, dtype=np.uint8)], starts, ends)
        own = run_hashes(words, begin, end) ^ mixed((end - begin).astype(np.uint64))
        same = own.view(np.int64) >> 32 == hashes
        np.add.at(change, begin[same], 1)
        np.add.at(change, end[same], -1)
    covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    turns = np.flatnonzero(covered[1:] != covered[:-1])
    return starts, turns[::2], turns[1::2]


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """All columns of ``docs``, the text without its repeated passages, and n_words, n_removed and removed.

    A word goes if it lies in a run of ``window`` words that also starts in a document with a smaller doc_id, as the
    texts were before any removal. ``removed`` lists the first and last word (exclusive) of each passage. What stays
    keeps its layout; a text that loses nothing stays as it is, and a null text stays null. A null doc_id counts as the
    smallest. Rows with the same doc_id do not count as repeats of each other. Columns of ``docs`` that have a new
    column's name are replaced. An empty table gives an empty one.
    """
    texts = docs.select(document_key(docs).alias("key"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    repeated = written(repeated_stretches(texts, window).select(
        F.col("key").alias("__key"), F.col("stretches").alias("__stretches")), "repeated")
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed", "removed")]
    names = [*columns, "n_words", "n_removed", "removed"]
    spans = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (rows.slice(at, CLEANED_ROWS) for rows in batches for at in range(0, rows.num_rows, CLEANED_ROWS)):
            texts, words, lost, removed = [], [], [], []
            for text, own in zip(batch["text"].to_pylist(), batch["__stretches"], strict=True):
                rows = own.values
                begin, size, hashes = (np.array([], dtype=np.int64) if rows is None else rows.field(f).to_numpy(zero_copy_only=False)
                                       for f in ("begin", "size", "hash"))
                data = (text or "").encode("utf-8")
                starts, firsts, ends = covered_words(data, begin, size, hashes)
                if len(firsts):
                    cuts = np.append(starts, len(data))
                    kept = zip([0, *cuts[ends]], [*cuts[firsts], len(data)], strict=True)
                    text = b"".join(data[a:b] for a, b in kept).decode("utf-8")
                texts.append(text)
                words.append(len(starts))
                lost.append(int((ends - firsts).sum()))
                removed.append([{"first": a, "end": b} for a, b in zip(firsts.tolist(), ends.tolist(), strict=True)])
            new = {"text": pa.array(texts, pa.string()), "n_words": pa.array(words, pa.int64()),
                   "n_removed": pa.array(lost, pa.int64()), "removed": pa.array(removed, spans)}
            yield pa.RecordBatch.from_arrays([new[c] if c in new else batch[c] for c in names], names=names)

    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in columns), "n_words long, n_removed long",
                        "removed array<struct<first: long, end: long>>"])
    concerned = hash_set(repeated.select(F.xxhash64("__key").alias("code")), "code")

    def clean_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from clean(batch.filter(pa.array(~in_set(concerned, batch["__code"].to_numpy().view(np.uint64)))) for batch in batches)

    keyed = docs.select(*columns, document_key(docs).alias("__key")).withColumn("__code", F.xxhash64("__key"))
    met = only_members(keyed, "__code", concerned).join(repeated, "__key", "left").select(*columns, "__stretches")
    # Documents without repeated passages need not travel to meet any.
    nothing = F.lit(None).cast(repeated.schema["__stretches"].dataType).alias("__stretches")
    apart = keyed.select(*columns, "__code", nothing)
    return met.mapInArrow(clean, schema).union(apart.mapInArrow(clean_others, schema))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Remove from every document the passages that an earlier one holds, and digest the words that stay."""
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(corpus_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"), "removed")
