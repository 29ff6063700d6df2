"""Document fingerprints by content-defined chunking.

A gear hash over the last sixteen bytes decides where a text is cut, so an edit moves only the cuts near it. The
cuts are normalised: they are rare until a chunk has its usual size and frequent after it. A fingerprint is the
set of the chunks' digests and lengths. How much of one text another holds is the length of the chunks that they
share over the length of the first one's chunks.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.tables import corpus_table

MIN_BYTES, USUAL_BYTES, MAX_BYTES = 16, 40, 160
#: A cut needs so many leading zero bits in the hash: before and after the usual size.
STRICT_BITS, LOOSE_BITS = 7, 4
DIGEST_BYTES = 5
GEAR = np.random.default_rng(20).integers(0, 2**32, 256, dtype=np.uint32)


def cut_points(data: bytes) -> list[int]:
    """The ends of the chunks of ``data``."""
    gear = GEAR[np.frombuffer(data, dtype=np.uint8)]
    for width in (1, 2, 4, 8):  # sums over the last 2, 4, 8 and 16 bytes
        wider = gear.copy()
        wider[width:] += gear[:-width] << np.uint32(width)
        gear = wider
    loose = np.flatnonzero(gear < 1 << (32 - LOOSE_BITS))
    strict = (loose[gear[loose] < 1 << (32 - STRICT_BITS)] + 1).tolist()
    loose = (loose + 1).tolist()
    size, start, ends = len(data), 0, []
    while size - start > MIN_BYTES:
        at = bisect_left(strict, start + MIN_BYTES)
        if at == len(strict) or strict[at] >= start + USUAL_BYTES:
            at = bisect_left(loose, start + USUAL_BYTES)
            end = loose[at] if at < len(loose) else size
        else:
            end = strict[at]
        start = min(end, start + MAX_BYTES, size)
        ends.append(start)
    if start < size:
        ends.append(size)
    return ends


def fingerprint(text: str) -> dict[bytes, int]:
    """Digest to length of each distinct chunk. An empty text has none."""
    data = text.encode("utf-8")
    start, chunks = 0, {}
    for end in cut_points(data):
        chunks[xxhash.xxh3_64_digest(data[start:end])[:DIGEST_BYTES]] = end - start
        start = end
    return chunks


def as_text(chunks: dict[bytes, int]) -> str:
    """A fingerprint as base64: per chunk, in the order of their digests, the digest and a byte for the length."""
    return base64.b64encode(b"".join(d + bytes((chunks[d],)) for d in sorted(chunks))).decode("ascii")


def containment(chunks: dict[bytes, int], other: dict[bytes, int]) -> float:
    """The share of the first text, by length, that the other holds. Equal ones give 1, an empty one else 0."""
    if chunks == other:
        return 1.0
    return sum(chunks[d] for d in chunks.keys() & other.keys()) / max(1, sum(chunks.values()))


def beside_next(docs: DataFrame) -> DataFrame:
    """Documents in blocks of neighbouring ids: block, follows, doc_id, text.

    A block is sorted by doc_id (nulls first) and ends with a copy, marked ``follows``, of the document after its
    last one; the last block ends with the first document. So each document stands before the next one although no
    task sees the whole order.
    """
    lowest = -(2**63)
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("key"), "doc_id", "text")
    blocks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / blocks for i in range(1, blocks)]
    row = keyed.agg(F.min("key").alias("first"), F.percentile_approx("key", shares, 100 * blocks).alias("heads")).first()
    first = row["first"]
    heads = np.array(sorted({h for h in row["heads"] or [] if h > first}), dtype=np.int64)

    @F.pandas_udf("array<struct<block: int, follows: boolean>>")
    def places(key: pd.Series) -> pd.Series:
        own = np.searchsorted(heads, key.to_numpy(), side="right")
        is_head = np.isin(key.to_numpy(), heads)
        return pd.Series([
            [{"block": b, "follows": False}]
            + ([{"block": b - 1, "follows": True}] if head else [])
            + ([{"block": len(heads), "follows": True}] if k == first else [])
            for b, head, k in zip(own.tolist(), is_head.tolist(), key.tolist(), strict=True)])

    return (keyed.select(F.explode(places("key")).alias("at"), "key", "doc_id", "text")
            .select("at.block", "at.follows", "key", "doc_id", "text")
            .repartition("block").sortWithinPartitions("block", "follows", "key", "text").drop("key"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited version of it and the next document, and say how alike they are.

    The edit replaces the last quarter of the text by the beginning of the next document. A null text counts as
    empty. Repeated rows follow each other in order of their texts; a single document is its own next one.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            out = []
            for block, follows, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = text or ""
                chunks = fingerprint(text)
                if before and before[0] == block:
                    out.append(_compared(*before[1:], text, chunks))
                before = None if follows else (block, doc_id, text, chunks)
            if out:
                yield pa.RecordBatch.from_pylist(out)

    return beside_next(docs).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def _compared(doc_id: int | None, text: str, chunks: dict[bytes, int], after: str, after_chunks: dict[bytes, int]) -> dict:
    replaced = len(text) // 4
    edited = text[:len(text) - replaced] + after[:replaced]
    edited_chunks = fingerprint(edited)
    return {
        "doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode("utf-8")).hexdigest(),
        "fingerprint": as_text(chunks), "edited_fingerprint": as_text(edited_chunks),
        "near_edited": containment(chunks, edited_chunks), "near_next": containment(chunks, after_chunks),
    }


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """How well fingerprints of whole documents recognise an edited version and tell apart the next document."""
    return compare_with_edits(corpus_table(spark, root, "documents"))
