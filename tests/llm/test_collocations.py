"""Phrase mining against counting every phrase of small texts, made up for the test, in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from draftlens.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n int"


def brute_force(rows, longest, least, first):
    """(lang, rank, phrase, a, l, r, score) of each language's best phrases."""
    counts = {}
    for _, text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            found.update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        best = []
        for p, a in frequent.items():
            inside = any(len(q) > len(p) and 100 * b >= 50 * a
                         and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in frequent.items())
            if not inside:
                score, k = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(best)[:first])]
    return sorted(out)


def mined(spark, rows, least, first, bits=64):
    docs = spark.createDataFrame(rows, SCHEMA)
    phrases = collocations.frequent_phrases(docs, 3, least, bits)
    best = collocations.best_phrases(collocations.without_parts(collocations.scored_phrases(phrases)), first)
    return sorted(map(tuple, best.select("lang", "rank", "phrase", "a", "l", "r", "score").collect()))


def odd_rows():
    draw = random.Random(5)
    words = ["New", "york", "CITY", "Été", "ß", "a-b", "x", "　", "新しい"]
    rows = [(i, "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", " ", ", ", "\r\n", ".", "! "])
                        for _ in range(draw.randrange(60))), draw.choice(["en", "de", None, "und"]), 0)
            for i in range(60)]
    return [*rows, (7, "new york city " * 300, "en", 1), (7, "new york city " * 300, "en", 1), (None, "x x x", None, 0),
            (None, None, "en", 0), (99, "", "fr", 0), (98, "bonjour", "fr", 0)]


@pytest.mark.parametrize("bits", [64, 5])
def test_equals_counting_all_phrases(spark, bits):
    """With fingerprints of 5 bits nearly all phrases share one, so they are told apart by their text."""
    expected = brute_force(odd_rows(), 3, 4, 12)
    assert len(expected) > 20
    assert mined(spark, odd_rows(), 4, 12, bits) == expected


def test_texts_of_several_blocks_and_tables_without_phrases(spark):
    long = [*odd_rows(), *((1000 + i, "good morning, new york " * 20_000, "en", 0) for i in range(4))]
    assert sum(len(text or "") for _, text, _, _ in long) > 1.5 * collocations.BLOCK_BYTES
    assert mined(spark, long, 4, 50) == brute_force(long, 3, 4, 50)
    assert mined(spark, odd_rows()[:0], 2, 5) == []
    assert mined(spark, [(1, "once only", "en", 0)], 2, 5) == []


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [("en", "a", 1, 3 * 10**12), ("en", "b", 1, 3 * 10**12 + 1), ("en", "a b", 2, 3 * 10**12)]
    scored = collocations.scored_phrases(spark.createDataFrame(rows, "lang string, phrase string, size int, n long"))
    assert [r.score for r in scored.collect()] == [10**6 * (3 * 10**12) // (3 * 10**12 + 1)]
