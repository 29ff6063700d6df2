"""Vector codes against the same rounds of assignment in plain Python, on small vectors made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from draftlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, code string"


def brute_force(rows, rounds):
    """vec_id, the four entry numbers and the error of each usable vector, and the final entries of each part."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v, _, _ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    parts = [[v[p * width:(p + 1) * width] for _, v in kept] for p in range(4)]
    books = [part[:256] for part in parts]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, part in enumerate(parts):
            chosen = {}
            for x in part:
                chosen.setdefault(nearest(x, books[p])[1], []).append(x)
            books[p] = [[sum(c) // len(chosen[k]) for c in zip(*chosen[k], strict=True)] if k in chosen else e
                        for k, e in enumerate(books[p])]
    found = [[nearest(part[i], books[p]) for p, part in enumerate(parts)] for i in range(len(kept))]
    return [(i, bytes(k for _, k in f), sum(d for d, _ in f)) for (i, _), f in zip(kept, found, strict=True)], books


def made_up_rows():
    draw = random.Random(3)
    rows = [(i, [draw.choice([-1.5, -0.001, 0.0, 0.25, draw.gauss(0, 1)]) for _ in range(8)], draw.choice([1, 2, None]), "x")
            for i in range(400)]
    return [*rows, rows[5], (1000, None, 1, "x"), (1001, [1.0] * 7 + [None], 1, "x"), (1002, [math.nan] * 8, 1, "x"),
            (1003, [-math.inf] * 8, None, "x")]


def test_equals_plain_rounds(spark):
    expected, books = brute_force(made_up_rows(), 4)
    coded, codebooks = vector_codes.compress_vectors(spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5))
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in coded.collect()) == expected
    assert [e.tolist() for e in codebooks] == books


def test_decoded_vectors_are_near_and_other_widths_get_no_code(spark):
    rows = [(i, [i / 50.0] * 8, 0, "x") for i in range(200)]
    odd = [(500, [1.0] * 4, 0, "x"), (501, [], 0, "x"), (502, [1e9] * 8, 0, "x")]
    coded, codebooks = vector_codes.compress_vectors(spark.createDataFrame(rows + odd, SCHEMA))
    codes = {r.vec_id: r.code for r in coded.collect()}
    assert len(codes) == 203 and codes[500] is None and codes[501] is None and codes[502] is None
    decoded = vector_codes.decode([codes[i] for i in range(200)], codebooks)
    assert np.abs(decoded - [v for _, v, _, _ in rows]).max() < 0.01


@pytest.mark.parametrize("rows", [[], [(1, None, 1, "x")]])
def test_no_usable_vector(spark, rows):
    coded, codebooks = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert coded.collect() == [] and codebooks == []


def test_errors_add_up_per_label(spark, tmp_path):
    spark.createDataFrame(made_up_rows(), SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    labels = {i: label for i, _, label, _ in made_up_rows()}
    for row in rows:
        assert row.label_error == sum(r.error for r in rows if labels[r.vec_id] == labels[row.vec_id])
    assert len({r.codebooks_sha256 for r in rows}) == 1 and all(len(r.code) == 8 for r in rows)
