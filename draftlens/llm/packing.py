"""Best-fit packing of tokenized documents into training sequences of a fixed length.

What fits together depends on lengths alone, and there are at most ``capacity`` of them. The packing is therefore
solved on the histogram of lengths, whose size does not grow with the corpus, as runs of equal sequences: "so many
sequences hold one piece of 700 tokens and two of 162". Spark then ranks the pieces of each length and looks up
each rank's place in the runs.

The histogram is solved in two steps. Martello and Toth's dominance reduction fixes sets of one to three pieces
that are at least as good as any other set holding their largest piece, and takes them out of the instance. Best
fit, longest pieces first, places what remains.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.llm.tables import corpus_table, written
from draftlens.llm.tokens import ranks_path, read_ranks, tokenizer_memo

CAPACITY = 1024
END_OF_DOCUMENT = 2
#: Pieces of one length are ranked in slices of about so many rows, so a very common length is no single group.
SLICE_ROWS = 100_000
MIN_SLICES = 256
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Ids travel as bytes of this type, which holds every id of a vocabulary of up to 65,536 tokens, or else of the other.
SHORT_IDS, LONG_IDS = "<u2", "<u4"


@dataclass(frozen=True)
class Run:
    """``sequences`` equal sequences; ``slots`` holds (length, pieces of that length) in their order."""

    slots: tuple[tuple[int, int], ...]
    sequences: int


def dominating_companions(left: np.ndarray, length: int) -> tuple[int, ...] | None:
    """The pieces to put beside one of ``length`` such that no other choice can be better, or None if unproven.

    ``left[n]`` counts the pieces of length n; ``len(left) - 1`` is the capacity.
    """
    room = len(left) - 1 - length
    free = left[: room + 1].copy()
    if length <= room:
        free[length] -= 1
    sizes = np.flatnonzero(free)
    if not len(sizes):
        return ()
    largest = int(sizes[-1])
    smallest = np.repeat(sizes[:3], np.minimum(free[sizes[:3]], 3))[:3]
    if largest == room or len(smallest) < 2 or smallest[:2].sum() > room:
        return (largest,)
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # At most two companions fit: find, for each size, the largest partner that fits beside it.
    at_most = np.zeros(room + 1, dtype=np.int64)
    at_most[sizes] = sizes
    at_most = np.maximum.accumulate(at_most)
    partner = at_most[room - sizes]
    lone = (partner == sizes) & (free[sizes] < 2)
    partner[lone] = at_most[np.maximum(sizes[lone] - 1, 0)]
    pairs = (partner > 0) & (sizes + partner > largest)
    if not pairs.any():
        return (largest,)
    second = int(partner[-1])
    if second and np.minimum(sizes, partner)[pairs].max() <= second:
        return (largest, second)
    return None


def fix_dominating_sets(left: np.ndarray) -> list[Run]:
    """Take every provably best set out of ``left`` and return them as runs."""
    fixed: list[Run] = []
    changed = True
    while changed:
        changed = False
        for length in range(len(left) - 1, 0, -1):
            while left[length]:
                companions = dominating_companions(left, length)
                if companions is None:
                    break
                slots = Counter((length, *companions))
                sequences = min(int(left[n]) // k for n, k in slots.items())
                for n, k in slots.items():
                    left[n] -= k * sequences
                fixed.append(Run(tuple(slots.items()), sequences))
                changed = True
    return fixed


def best_fit(left: np.ndarray) -> list[Run]:
    """Place all pieces of ``left``, longest first, each into the fullest sequence that has room."""
    capacity = len(left) - 1
    open_runs: list[list[Run]] = [[] for _ in range(capacity + 1)]  # by room left
    for length in range(capacity, 0, -1):
        pieces = int(left[length])
        while pieces:
            room = next((r for r in range(length, capacity + 1) if open_runs[r]), capacity)
            run = open_runs[room].pop() if open_runs[room] else Run((), pieces)
            each = min(room // length, pieces)
            taken = min(run.sequences, pieces // each)
            open_runs[room - each * length].append(Run((*run.slots, (length, each)), taken))
            if run.slots and run.sequences > taken:
                open_runs[room].append(Run(run.slots, run.sequences - taken))
            pieces -= taken * each
    return [run for runs in open_runs for run in runs]


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Runs of sequences that together hold ``counts[n]`` pieces of each length n from 1 to ``capacity``."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, pieces in counts.items():
        left[length] = pieces
    return fix_dominating_sets(left) + best_fit(left)


def _cut(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces of at most ``capacity`` ids with their starts; only the first may be shorter than that."""
    end = len(ids) % capacity or capacity
    start = 0
    while start < len(ids):
        yield start, ids[start:end]
        start, end = end, end + capacity


def id_type(ranks_file: str | None = None) -> str:
    """The shortest type that holds all ids of a vocabulary."""
    return SHORT_IDS if max(read_ranks(ranks_path(ranks_file)).values(), default=0) < 2**16 else LONG_IDS


def tokenized_pieces(docs: DataFrame, capacity: int = CAPACITY, ranks_file: str | None = None,
                     ids_as: str | None = None) -> DataFrame:
    """One row per piece of each document: doc_id, piece, start, length, ids_crc32 and, if a type is given, ids as its bytes.

    A document is its ids and an end mark; a null text counts as empty. Repeated rows are packed as often as they
    occur, and a null doc_id is kept. Columns other than doc_id and text are ignored.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = tokenizer_memo(ranks_path(ranks_file))
        end_mark = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                rows, arrays = [], []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    ids = np.frombuffer(memo.encode(text or "") + end_mark, dtype="<u4")
                    for piece, (start, own) in enumerate(_cut(ids, capacity)):
                        rows.append((doc_id, piece, start, len(own), zlib.crc32(own)))
                        if ids_as:
                            arrays.append(own.astype(ids_as).tobytes())
                if not rows:
                    continue
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                columns = [pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if ids_as:
                    columns.append(pa.array(arrays, pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = PIECE_SCHEMA + (", ids binary" if ids_as else "")
    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(pieces, schema)


def _places(runs: list[Run]) -> dict[str, np.ndarray]:
    """The runs as arrays sorted by (length, first rank): who sits where."""
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for run in runs:
        offset = 0
        for length, each in run.slots:
            rows.append((length, used[length], each, sequence, offset))
            used[length] += each * run.sequences
            offset += length * each
        sequence += run.sequences
    rows.sort()
    names = ("length", "rank", "each", "sequence", "offset")
    return {n: np.array(c, dtype=np.int64) for n, c in zip(names, zip(*rows, strict=True), strict=True)} if rows else {}


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to a written table of pieces (see ``tokenized_pieces``).

    Every sequence is filled from offset 0 without gaps. Sequences are as few as the packing finds, which is seldom
    more than the total length over the capacity, rounded up.
    """
    histogram = {r["length"]: r["pieces"] for r in pieces.groupBy("length").agg(F.count("*").alias("pieces")).collect()}
    places = _places(pack_lengths(histogram, capacity))
    kept = pieces.columns
    slices = max(MIN_SLICES, sum(histogram.values()) // SLICE_ROWS)

    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(slices)))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (sliced.groupBy("length", "slice").agg(F.count("*").alias("pieces"))
              .select("length", "slice", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "ids_crc32", "start")
    ranked = (sliced.withColumn("rank", F.row_number().over(within) - 1)
              .join(firsts, ["length", "slice"])
              .withColumn("rank", F.col("rank") + F.col("first")).drop("slice", "first"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One sort key for (length, rank): ranks stay below 2**50.
        starts = (places["length"] << 50) + places["rank"] if places else None
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            at = np.searchsorted(starts, (length << 50) + rank, side="right") - 1
            within_run = rank - places["rank"][at]
            sequence, place = np.divmod(within_run, places["each"][at])
            out = {c: batch[c] for c in kept}
            out["sequence_id"] = pa.array(places["sequence"][at] + sequence)
            out["offset"] = pa.array(places["offset"][at] + place * length)
            yield pa.RecordBatch.from_pydict(out)

    schema = ", ".join(f"{c} {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long"
    return ranked.select(*kept, "rank").mapInArrow(look_up, schema)


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, ranks_file: str | None = None,
                   ids_as: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences. An empty table gives an empty result."""
    return place_pieces(written(tokenized_pieces(docs, capacity, ranks_file, ids_as), "pieces"), capacity)


def packed_sequences(docs: DataFrame, capacity: int = CAPACITY, ranks_file: str | None = None) -> DataFrame:
    """The training sequences themselves: sequence_id, doc_ids, lengths and the joined ids of their pieces."""
    kind = id_type(ranks_file)
    placed = pack_documents(docs, capacity, ranks_file, ids_as=kind)
    held = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids")))
    joined = placed.groupBy("sequence_id").agg(held.alias("held")).select(
        "sequence_id", F.col("held.doc_id").alias("doc_ids"), F.col("held.length").alias("lengths"),
        F.col("held.ids").alias("ids"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [b"".join(pieces) for pieces in batch["ids"].to_pylist()]
            ends = np.cumsum([0, *map(len, data)], dtype=np.int32) // np.dtype(kind).itemsize
            ids = np.frombuffer(b"".join(data), dtype=kind).astype(np.int32)
            yield batch.set_column(3, "ids", pa.ListArray.from_arrays(ends, ids))

    return joined.mapInArrow(unpack, "sequence_id long, doc_ids array<long>, lengths array<long>, ids array<int>")


def document_places(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens and say where each piece lies."""
    return pack_documents(corpus_table(spark, root, "documents"))
