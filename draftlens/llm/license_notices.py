"""Licence notices in texts, also with typing errors.

Texts become lower-case words, one space apart. A notice that may differ in k letters is cut into k + 1 seeds: wherever
it stands with at most k errors, one of its seeds stands unchanged. One automaton finds the seeds of all notices in a
single pass; only around them does a bounded-error match look for the whole notice and count its errors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.tables import corpus_table


@dataclass(frozen=True)
class Notice:
    """A notice in lower-case words. ``exact`` words tell it from others' notices, so they must stand unchanged."""

    label: str
    text: str
    exact: frozenset[str] = frozenset()
    errors: int = 3


#: Wordings that name a licence beyond doubt, searched for as they are.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Notices searched for with errors.
NOTICES = (
    Notice("mit", "under the mit license", frozenset({"mit"}), 2),
    Notice("mit", "permission is hereby granted free of charge to any person"),
    Notice("apache-2", "apache license version 2", frozenset({"2"})),
    Notice("cc-by-nc", "licensed under cc by nc", frozenset({"cc", "by", "nc"}), 2),
    Notice("gpl-2", "gnu general public license version 2", frozenset({"2"})),
    Notice("gpl-3", "gnu general public license version 3", frozenset({"3"})),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("mpl-2", "mozilla public license version 2", frozenset({"2"})),
    Notice("bsd", "redistribution and use in source and binary forms"),
)

#: Bytes of lower-cased words stay; all others become spaces.
WORD_BYTES = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
    for c in range(256))

PLACE = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("errors", pa.int32()),
                   ("likeness", pa.float64()), ("phrase", pa.bool_())])


def seeds(notice: Notice) -> list[tuple[int, str]]:
    """Where each of the errors + 1 pieces of a notice begins, and the piece."""
    n, length = notice.errors + 1, len(notice.text)
    cuts = [length * i // n for i in range(n + 1)]
    return [(a, notice.text[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


class NoticeFinder:
    """Finds phrases and notices in texts."""

    def __init__(self, phrases: Mapping[str, str], notices: Sequence[Notice]):
        self.notices = notices
        #: The spaces around a notice are no part of it, so matches cover whole words.
        self.patterns = [regex.compile(rf"(?b) (?:{regex.escape(n.text, literal_spaces=True)}){{e<={n.errors}}} ")
                         for n in notices]
        known = defaultdict(list)
        for text, label in phrases.items():
            known[f" {text} "].append((None, len(text) + 1, label))
        for i, notice in enumerate(notices):
            for start, piece in seeds(notice):
                known[piece].append((i, start + len(piece) - 1, notice.label))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in known.items():
            self.automaton.add_word(piece, uses)
        if known:
            self.automaton.make_automaton()
        self.empty = not known

    def places(self, text: bytes) -> tuple[int, list[dict]]:
        """The number of words of a UTF-8 text and the places of phrases and notices, in the order of the text."""
        words = text.translate(WORD_BYTES).split()
        spaced = f" {b' '.join(words).decode('utf-8', 'replace')} "
        found, near = [], defaultdict(list)
        for end, uses in () if self.empty else self.automaton.iter(spaced):
            for notice, before, label in uses:
                if notice is None:
                    found.append((end - before + 1, end, label, 0, 1.0, True))
                else:
                    near[notice].append(end - before)
        plain = {place[:3] for place in found}
        for i, starts in near.items():
            found += (place for place in self.verified(i, sorted(starts), spaced) if place[:3] not in plain)
        found.sort()
        places, word, at = [], 0, 1
        for start, end, label, errors, likeness, phrase in found:
            word += spaced.count(" ", at, start)
            at = start
            last = word + spaced.count(" ", start, end) + 1
            places.append({"label": label, "first_word": word, "end_word": last, "errors": errors, "likeness": likeness,
                           "phrase": phrase})
        return len(words), places

    def verified(self, i: int, starts: list[int], spaced: str) -> Iterator[tuple]:
        """Matches of a notice near the places where its seeds let it begin."""
        notice, pattern, length = self.notices[i], self.patterns[i], len(self.notices[i].text)
        first = last = starts[0]
        for start in [*starts[1:], None]:
            if start is not None and start - last <= 2 * notice.errors:
                last = start
                continue
            around = spaced[max(0, first - notice.errors - 1):last + length + notice.errors + 1]
            if notice.exact.issubset(around.split(" ")) and (match := pattern.search(around)):
                if notice.exact.issubset(match[0].split(" ")):
                    errors, begin = sum(match.fuzzy_counts), max(0, first - notice.errors - 1)
                    yield (begin + match.start() + 1, begin + match.end() - 1, notice.label, errors,
                           1 - errors / length, False)
            first = last = start


@lru_cache(maxsize=4)
def _finder(phrases: tuple[tuple[str, str], ...], notices: tuple[Notice, ...]) -> NoticeFinder:
    return NoticeFinder(dict(phrases), notices)


def find_notices(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                 notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """doc_id, n_words and ``places`` for every row of ``docs``.

    A place has a label, the first word and the word after the last one, counted from 0, the number of letters that
    differ, the share of letters that agree, and whether it is one of the ``phrases``. A null text counts as empty: no
    words, no places. Repeated rows and null ids are kept as they are; other columns are ignored.
    """
    known = tuple(phrases.items()), tuple(notices)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(*known)
        for batch in batches:
            counts, places = [], []
            for text in batch["text"]:
                n, found = finder.places(text.as_py())
                counts.append(n)
                places.append(found)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()),
                                              pa.array(places, pa.list_(PLACE))], names=["doc_id", "n_words", "places"])

    text = F.coalesce(docs["text"], F.lit("")).cast("binary")
    return docs.select("doc_id", text.alias("text")).mapInArrow(
        search, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, places array<struct<label: string, "
                "first_word: long, end_word: long, errors: int, likeness: double, phrase: boolean>>")


def document_notices(spark: SparkSession, root: str) -> DataFrame:
    """Which licences each document names, where its plain wordings stand, and how sure the best find is."""
    phrases = F.filter("places", lambda place: place["phrase"])

    def labels(places: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")

    starts = F.transform(phrases, lambda place: place["first_word"])
    best = F.array_max(F.transform("places", lambda place: place["likeness"]))
    return find_notices(corpus_table(spark, root, "documents")).select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"),
        labels(F.col("places")).alias("labels"), F.coalesce(best, F.lit(0.0)).alias("score"), "places")
