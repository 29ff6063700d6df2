"""Rows that are there twice, and words as long as whole texts; all made up for the test."""

from __future__ import annotations

import os
import time

import numpy as np
import tiktoken

from draftlens.llm import bpe, neighbours
from draftlens.llm.tokens import KEPT_LENGTH, SPLIT_PATTERN, TokenizerMemo, ranks_path, read_ranks


def test_repeated_vectors_are_one_neighbour(spark):
    rows = [(i, np.random.default_rng(i).normal(size=8).tolist()) for i in range(40)]
    vectors = spark.createDataFrame(rows + rows[:20], "vec_id long, embedding array<float>")
    found = neighbours.nearest(neighbours.build_index(vectors), vectors.where("vec_id = 0")).collect()
    assert sorted(r.rank for r in found) == list(range(1, 11)) and len({r.vec_id for r in found}) == 10


def test_words_as_long_as_texts():
    path = ranks_path(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ranks = {token.encode("latin-1"): rank for token, rank in read_ranks(path).items()}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    letters = "".join(np.random.default_rng(1).choice(list("etaoinshrdlu"), 400_000))
    encoder, memo = bpe.BytePairEncoder(path), TokenizerMemo(path)
    for text in (letters[:3000], "a " + letters[:3000] + " b c", "新しい本" * 200 + " 本 " + "é" * 500):
        expected = plain.encode_ordinary(text)
        for coder in (encoder, memo):
            assert np.frombuffer(coder.encode(text), dtype="<u4").tolist() == expected
            assert max(map(len, coder.known), default=0) <= KEPT_LENGTH
    took = []
    for n in (100_000, 400_000):
        start = time.process_time()
        encoder.encode(letters[:n])
        took.append(time.process_time() - start)
    assert took[1] < 10 * took[0], "in proportion to the length, not to its square"
