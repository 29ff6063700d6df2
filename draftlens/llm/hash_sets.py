"""Sets of hashes of a limited size, small enough for every task.

A set knows only the slot that a hash falls into. It never misses a member, but may take another hash for one, and more
often so the fuller it is. Operators therefore use it to leave work out early, not to decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most slots of a set, as a power of two: 8 MB.
SET_BITS = 26
#: A set of few members is made smaller as long as it has so many slots for each, so that it travels lighter.
SLOTS_PER_MEMBER = 256


def in_set(members: np.ndarray, hashes: np.ndarray, bits: int = 64) -> np.ndarray:
    """Which hashes of so many bits may be members."""
    slots = (hashes >> np.uint64(max(0, bits - SET_BITS))) & np.uint64(64 * len(members) - 1)
    return (members[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def hash_set(rows: DataFrame, column: str, bits: int = 64) -> np.ndarray:
    """The set of the hashes in a column. At most 2**20 rows of 64 slots reach the driver, whatever their number."""
    slot = F.shiftrightunsigned(column, max(0, bits - SET_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    words = rows.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("slots")).toArrow()
    members = np.zeros(1 << (SET_BITS - 6), dtype=np.uint64)
    members[words["word"].to_numpy()] = words["slots"].to_numpy().view(np.uint64)
    held = int(np.bitwise_count(members).sum())
    while len(members) > 1 and 32 * len(members) >= SLOTS_PER_MEMBER * held:
        half = len(members) // 2
        members = members[:half] | members[half:]
    return members


def only_members(rows: DataFrame, code: str, members: np.ndarray, wanted: bool = True) -> DataFrame:
    """The rows whose hash in the column ``code`` may be a member, or else the others; no shuffle is needed."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_set(members, batch[code].to_numpy().view(np.uint64)) == wanted))

    return rows.mapInArrow(choose, rows.schema)
