"""Allow and block rules for urls, held in cascades of Bloom filters.

A rule is a host and the beginning of a path. It holds for the host and all its subdomains; the longest rule that
fits a url decides. Asking "is this host and path a rule?" needs exact membership, which one Bloom filter does not
give. A cascade does, for a known set of keys: its first level holds the listed keys, its second those other keys of
the corpus that the first takes for listed, its third the listed keys that the second holds by mistake, and so on
until no mistake is left. Its size follows the list, not the corpus, so every task can hold it and no join is needed.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.tables import corpus_table

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The rules that the job on pages applies: host and path in one, with the verdict.
PAGE_RULES = {"com/": ALLOW, "example.com/en/": BLOCK, "www.example.com/en/": ALLOW, "net/es/": BLOCK, "net/fr/": BLOCK}


class BloomFilter:
    """A Bloom filter over 64-bit hashes with the given share of false positives."""

    def __init__(self, hashes: np.ndarray, mistakes: float, salt: int):
        self.rounds = max(1, round(-math.log2(mistakes)))
        self.size = max(64, math.ceil(len(hashes) * self.rounds / math.log(2)))
        self.salt = np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)
        self.bits = np.zeros(self.size, dtype=bool)
        for at in self._places(hashes):
            self.bits[at] = True

    def _places(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        mixed = hashes ^ self.salt
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        step = (mixed >> np.uint64(32)) | np.uint64(1)
        for i in range(self.rounds):
            yield (mixed + np.uint64(i) * step) % np.uint64(self.size)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=bool)
        for at in self._places(hashes):
            found &= self.bits[at]
        return found


@dataclass(frozen=True)
class Cascade:
    """Exact membership for the listed keys among all keys it was built over."""

    levels: tuple[BloomFilter, ...]

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """The first level that lacks a key tells: levels in odd places hold listed keys, the others unlisted ones."""
        listed = np.zeros(len(hashes), dtype=bool)
        open_ = np.arange(len(hashes))
        for place, level in enumerate(self.levels, 1):
            found = level.holds(hashes[open_])
            listed[open_[~found]] = place % 2 == 0
            open_ = open_[found]
        listed[open_] = len(self.levels) % 2 == 1
        return listed


def key_hashes(keys: Iterable[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(k.encode("utf-8")) for k in keys], dtype=np.uint64)


def split_urls(pages: DataFrame) -> DataFrame:
    """page_id, host and path. Only A to Z are lower-cased; both are empty without a url or a ``://`` in it."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract("url", parts, i), F.lit("")) for i in (1, 2))
    return pages.select("page_id", F.translate(host, UPPER, LOWER).alias("host"), path.alias("path"))


def candidate_keys(host: str, path: str, path_lengths: list[int], most_labels: int = sys.maxsize) -> list[str]:
    """Every rule that could fit, longest first: the host and its parent domains with each beginning of the path.

    Domains of more labels than any rule has are left out, so a long host gives no more keys than others.
    """
    labels = host.rsplit(".", most_labels)[-most_labels:]
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    return sorted((h + path[:n] for h in hosts for n in path_lengths if n <= len(path)), key=lambda k: (-len(k), k))


def path_lengths(rules: Iterable[str]) -> list[int]:
    return sorted({len(rule) - (rule + "/").index("/") for rule in rules})


def most_labels(rules: Iterable[str]) -> int:
    return max((rule.partition("/")[0].count(".") + 1 for rule in rules), default=1)


def build_cascade(parts: DataFrame, listed: Iterable[str], lengths: list[int], labels: int = sys.maxsize) -> Cascade:
    """A cascade that is exact for every candidate key of the given hosts and paths.

    The first level's share of mistakes is set so that over the whole corpus they are about as many as the listed
    keys. Only these come back to the driver.
    """
    listed = sorted(set(listed))
    inside = np.unique(key_hashes(listed))
    share = min(0.5, max(len(inside), 64) / max(1, parts.count()))
    first = BloomFilter(inside, share, salt=1)

    def mistakes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {k for host, path in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                    for k in candidate_keys(host, path, lengths, labels)}
            hashes = key_hashes(keys)
            taken = hashes[first.holds(hashes) & ~np.isin(hashes, inside)]
            yield pa.RecordBatch.from_arrays([pa.array(taken.view(np.int64))], names=["key"])

    taken = parts.select("host", "path").mapInArrow(mistakes, "key long").distinct().collect()
    levels, members, others = [first], inside, np.array([r["key"] for r in taken], dtype=np.int64).view(np.uint64)
    while len(others):
        level = BloomFilter(others, 0.5, salt=len(levels) + 1)
        levels.append(level)
        members, others = others, members[level.holds(members)]
    return Cascade(tuple(levels))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """page_id, host, path, the longest rule that fits and its verdict; what no rule covers is allowed.

    ``rules`` maps a host and path beginning, written as one, to ``allow`` or ``block``. The list must fit in memory;
    the pages may be any number. Repeated pages are judged alike, a null page_id is kept.
    """
    parts = split_urls(pages)
    lengths, labels = path_lengths(rules), most_labels(rules)
    cascades = {v: build_cascade(parts, (r for r, own in rules.items() if own == v), lengths, labels)
                for v in sorted(set(rules.values()))}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [], []
            for row, (host, path) in enumerate(zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True)):
                own = candidate_keys(host, path, lengths, labels)
                keys += own
                owners += [row] * len(own)
            rule, verdict = [None] * batch.num_rows, [ALLOW] * batch.num_rows
            hashes = key_hashes(keys)
            found = [(int(at), v) for v, cascade in cascades.items() for at in np.flatnonzero(cascade.holds(hashes))]
            for at, v in sorted(found, reverse=True):  # keys are longest first, so the last one written wins
                rule[owners[at]], verdict[owners[at]] = keys[at], v
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                                             names=["page_id", "host", "path", "rule", "verdict"])

    kind = dict(parts.dtypes)["page_id"]
    return parts.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the url of every crawled page by the crawl's allow and block rules."""
    return judge_urls(corpus_table(spark, root, "pages"), PAGE_RULES)
