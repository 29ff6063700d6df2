"""Words of a text and hashes of word runs, computed on whole arrays.

A word is what lies between ASCII white space. Hashes are 64 bits wide, the same on every machine, and come from
prefix sums, so a run of any number of words costs the same.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LETTERS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, 2**bits of each."""
    out = []
    for base in (BASE, INVERSE):
        powers = np.ones(1, dtype=np.uint64)
        for i in range(bits):
            powers = np.concatenate([powers, powers * np.uint64(pow(base, 2**i, 2**64))])
        out.append(powers)
    return out[0], out[1]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, whatever stands before it."""
    up, down = _powers(max(16, len(values).bit_length()))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word of a UTF-8 text, and the byte after its last."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~SPACE[np.frombuffer(data, dtype=np.uint8)]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def word_hashes(data: bytes) -> np.ndarray:
    """A hash of each word."""
    starts, ends = word_bounds(data)
    return run_hashes(LETTERS[np.frombuffer(data, dtype=np.uint8)], starts, ends)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; none if there are fewer."""
    starts = np.arange(max(0, len(words) - size + 1))
    return run_hashes(words, starts, starts + size)
