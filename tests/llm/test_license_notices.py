"""Licence notices: plain wordings against a scan by words, and edited ones against edit distance."""

from __future__ import annotations

import random
import re
import string

from draftlens.llm import license_notices
from draftlens.llm.license_notices import NOTICES, PHRASES, NoticeFinder

FINDER = NoticeFinder(PHRASES, NOTICES)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_plain_wordings_equal_a_scan_by_words():
    draw = random.Random(1)
    bits = ["under", "the", "MIT", "license", "License", "version", "Apache", "2", "2.0", "CC", "BY-NC", "é", "cc", "by", "nc"]
    for _ in range(300):
        text = "".join(draw.choice(bits) + draw.choice([" ", "-", "\n", ". "]) for _ in range(draw.randrange(80)))
        text += draw.choice(["", "Under the MIT License", "apache license, VERSION 2", "CC BY-NC cc by nc"])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        expected = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                          if words[i:i + len(phrase.split())] == phrase.split())
        n, places = FINDER.places(text.encode())
        assert n == len(words)
        assert sorted((p["first_word"], p["label"]) for p in places if p["phrase"]) == expected


def test_finds_every_notice_with_few_errors_and_reports_its_words():
    draw = random.Random(2)
    for notice in NOTICES:
        for _ in range(60):
            edited = list(notice.text)
            for _ in range(draw.randrange(notice.errors + 1)):
                at = draw.randrange(1, len(edited) - 1)
                edited[at:at + draw.randrange(2)] = draw.choice([[], [draw.choice(string.ascii_lowercase)]])
            edited = "".join(edited)
            if edited.strip() != edited or "  " in edited or not notice.exact <= set(edited.split()):
                continue
            before = "some words before it " * draw.randrange(3)
            _, places = FINDER.places(f"{before}{edited} and after it".encode())
            own = [p for p in places if p["label"] == notice.label and p["errors"] <= notice.errors]
            assert own, edited
            words = f"{before}{edited} and after it".split()
            for place in own:
                found = " ".join(words[place["first_word"]:place["end_word"]])
                assert min(edit_distance(found, n.text) for n in (*NOTICES,) if n.label == notice.label) <= place["errors"] or (
                    place["phrase"])


def test_other_licences_are_not_taken_for_it():
    for text in ("under the mpl license", "apache license version 1.1", "licensed under cc by nd", "under the bit license",
                 "the committee under the limit licensed it", ""):
        assert FINDER.places(text.encode())[1] == [], text


def test_rows_of_every_kind(spark, tmp_path):
    rows = [(1, "Released UNDER the MIT-License. Under the MIT license", "x"), (1, None, None), (None, "", "x"),
            (3, "Apache Licence, Version 2.0", "x"), (4, "word " * 100_000 + "licensed under CC BY-NC", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, labels string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {(r.doc_id, r.n_words): r for r in license_notices.document_notices(spark, str(tmp_path)).collect()}
    assert len(found) == 5
    twice = found[(1, 9)]
    assert (twice.n_base, twice.first_word, twice.last_word, twice.base_labels, twice.score) == (2, 1, 5, "mit", 1.0)
    edited = found[(3, 5)]
    assert (edited.n_base, edited.first_word, edited.base_labels, edited.labels) == (0, None, "", "apache-2")
    assert 0.9 < edited.score < 1
    assert found[(4, 100_005)].first_word == 100_002 and found[(None, 0)].score == 0 and found[(1, 0)].labels == ""
    assert license_notices.find_notices(docs.limit(0)).collect() == []
