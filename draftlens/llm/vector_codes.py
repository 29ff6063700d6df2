"""Compression of vectors into one byte for each of four parts.

Components become integers. Each of the four equal parts of a vector is replaced by the number of its nearest entry in
the part's codebook, and the codebooks move towards the parts that chose them, in exact integer arithmetic.

Distances need no multiplication per vector. For each dimension, the distinct integers of a batch are its dictionary;
their squared differences to all entries are tabulated once. The distances of a part are then the table rows of its
dictionary codes, added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.tables import corpus_table, written

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Components whose integers are larger cannot be squared and added up in 64 bits.
LARGEST = 1 << 27
#: Vectors whose distances are added up at once, so that they stay in the processor's cache.
ADDED_AT_ONCE = 256

Codebooks = list[np.ndarray]


def integer_vectors(rows: DataFrame) -> DataFrame:
    """vec_id, label and the vector as integers, without vectors that are null or hold null or non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return rows.where(finite).select("vec_id", "label", whole.alias("vector"))


def usable(width: int) -> F.Column:
    return (F.size("vector") == width) & F.forall("vector", lambda x: F.abs(x) <= LARGEST)


def cut(vectors: np.ndarray) -> list[np.ndarray]:
    """The parts of each row; equal ones if the width allows."""
    return np.split(vectors, [vectors.shape[1] * part // PARTS for part in range(1, PARTS)], axis=1)


def nearest_entries(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number of the nearest entry, the lower one of equally near ones, and the squared distance."""
    tables, codes = [], []
    for values, own in zip(part.T, entries.T, strict=True):
        distinct, code = np.unique(values, return_inverse=True)
        tables.append((distinct[:, None] - own) ** 2)
        codes.append(code)
    if sum(int(table.max()) for table in tables) < 2**31:
        tables = [table.astype(np.int32) for table in tables]
    best, error = np.zeros(len(part), dtype=np.int64), np.zeros(len(part), dtype=np.int64)
    for at in range(0, len(part) if tables else 0, ADDED_AT_ONCE):
        near = slice(at, at + ADDED_AT_ONCE)
        distance = tables[0].take(codes[0][near], axis=0)
        for table, code in zip(tables[1:], codes[1:], strict=True):
            distance += table.take(code[near], axis=0)
        best[near] = distance.argmin(axis=1)
        error[near] = np.take_along_axis(distance, best[near, None], axis=1)[:, 0]
    return best, error


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def chosen_means(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """The codebooks after each entry that parts chose became their mean, rounded down."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(entries), dtype=np.int64) for entries in codebooks]
        sums = [np.zeros_like(entries) for entries in codebooks]
        for batch in batches:
            if not batch.num_rows:
                continue
            for part, entries, n, total in zip(cut(_matrix(batch)), codebooks, counts, sums, strict=True):
                best, _ = nearest_entries(part, entries)
                n += np.bincount(best, minlength=len(n))
                order = np.argsort(best, kind="stable")
                firsts = np.flatnonzero(np.diff(best[order], prepend=-1))
                total[best[order][firsts]] += np.add.reduceat(part[order], firsts, axis=0)
        for number, (n, total) in enumerate(zip(counts, sums, strict=True)):
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), number, dtype=np.int32)), pa.array(used.astype(np.int32)),
                 pa.array(n[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
                names=["part", "entry", "n", "sums"])

    widest = max(entries.shape[1] for entries in codebooks)
    added = (vectors.select("vector").mapInArrow(add, "part int, entry int, n long, sums array<long>")
             .groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(
                 *(F.sum(F.get("sums", F.lit(i))) for i in range(widest))).alias("sums")))
    moved = [entries.copy() for entries in codebooks]
    for row in added.collect():
        entries = moved[row.part]
        entries[row.entry] = [total // row.n for total in row.sums[:entries.shape[1]]]
    return moved


def train_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> Codebooks:
    """One codebook per part, begun with the vectors of the smallest ids. ``vectors`` are usable and of one width."""
    first = vectors.orderBy("vec_id", "vector").select("vector").limit(ENTRIES).collect()
    codebooks = cut(np.array([row.vector for row in first], dtype=np.int64))
    for _ in range(rounds):
        codebooks = chosen_means(vectors, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """vec_id, label, code (one byte per part) and error, the squared distance between vector and code."""
    kinds = dict(vectors.dtypes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [nearest_entries(part, entries)
                     for part, entries in zip(cut(_matrix(batch)), codebooks, strict=True)]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([code.tobytes() for code in codes], pa.binary()),
                 pa.array(sum(error for _, error in found))], names=["vec_id", "label", "code", "error"])

    return vectors.mapInArrow(assign, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long")


def decode(codes: Sequence[bytes], codebooks: Codebooks) -> np.ndarray:
    """The approximate vectors that codes stand for, in the scale of the original ones."""
    numbers = np.frombuffer(b"".join(codes), dtype=np.uint8).reshape(-1, PARTS)
    # The middle of the range that an integer stands for.
    return (np.concatenate([e[n] for e, n in zip(codebooks, numbers.T, strict=True)], axis=1) + 0.5) / SCALE


def compress_vectors(rows: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """vec_id, label, code and error for every vector of ``rows`` (vec_id, embedding, label), and the codebooks.

    Vectors that are null or hold null or non-finite components are left out. All others take part if they have the
    most frequent width (the larger of equally frequent ones) and no component beyond 131,072; the rest get a null code
    and error. Repeated rows count as often as they are there. Other columns are ignored. Without any vector the result
    is empty, and so is the list of codebooks.
    """
    vectors = written(integer_vectors(rows), "integer-vectors")
    common = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common.width if common else 0
    kept = vectors.where(usable(width))
    if not width or kept.isEmpty():
        return vectors.select("vec_id", "label", F.lit(None).cast("binary").alias("code"),
                              F.lit(None).cast("long").alias("error")), []
    codebooks = train_codebooks(kept, rounds)
    rest = vectors.where(~usable(width)).select("vec_id", "label", F.lit(None).alias("code"), F.lit(None).alias("error"))
    return encode(kept, codebooks).union(rest), codebooks


def codebooks_digest(codebooks: Codebooks) -> str:
    """SHA-256 of all components in decimal, separated by commas, by part, entry and position."""
    components = ",".join(str(x) for entries in codebooks for x in entries.ravel().tolist())
    return hashlib.sha256(components.encode("ascii")).hexdigest()


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Compress all embeddings; also how far the vectors of each label are from their codes in total."""
    coded, codebooks = compress_vectors(corpus_table(spark, root, "embeddings"))
    coded = written(coded, "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
