"""Byte-level BPE encoding and decoding in linear time, exact to the merge order.

A sequence of tokens is what the merges would produce exactly when each two neighbours are: encoding the bytes of
the pair alone must give back that pair. The encoder walks a word from the left, always takes the longest token
that matches, and steps back to a shorter one when it does not go with its left neighbour. A place from which no
token leads on is marked, so no place is tried twice. The longest match comes from an Aho-Corasick automaton,
which holds strings, so bytes are mapped to the characters of Latin-1.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.tables import corpus_table
from draftlens.llm.tokens import KEPT_LENGTH, MEMO_PARTS, SPLIT_PATTERN, WordMemo, ranks_path, read_ranks

class BytePairEncoder(WordMemo):
    """Encodes and decodes with one file of ranks."""

    def __init__(self, path: str):
        super().__init__()
        self.ranks = read_ranks(path)
        self.token_bytes = {rank: token.encode("latin-1") for token, rank in self.ranks.items()}
        self.longest_token = max(map(len, self.ranks))
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.words: dict[str, bytes] = {}
        self.fits: dict[tuple[str, str], bool] = {}

    def merged(self, word: str) -> list[str]:
        """The tokens of a short word by applying the merges in rank order."""
        tokens = list(word)
        while len(tokens) > 1:
            ranked = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(tokens, tokens[1:], strict=False)]
            best = min(ranked)
            if best == len(self.ranks):
                break
            at = ranked.index(best)
            tokens[at:at + 2] = [tokens[at] + tokens[at + 1]]
        return tokens

    def compatible(self, left: str, right: str) -> bool:
        """Whether the merges can leave these two tokens side by side."""
        pair = (left, right)
        known = self.fits.get(pair)
        if known is None:
            if len(self.fits) >= MEMO_PARTS:
                self.fits.clear()
            known = self.fits[pair] = self.merged(left + right) == [left, right]
        return known

    def shorter(self, token: str) -> str:
        """The longest token that ``token`` starts with, other than itself; empty if there is none."""
        for end in range(len(token) - 1, 0, -1):
            if token[:end] in self.ranks:
                return token[:end]
        return ""

    def longest(self, word: str, start: int) -> str:
        """The longest token found at ``start``. Every single byte is a token, so there is one."""
        return next(self.automaton.iter_long(word[start:start + self.longest_token]))[1]

    def tokens(self, word: str) -> list[str]:
        """The tokens of one word, given as Latin-1 characters."""
        if word in self.ranks:
            return [word]
        found: list[str] = []
        dead_ends = bytearray(len(word) + 1)
        at = 0
        token = self.longest(word, 0)
        while True:
            end = at + len(token)
            if not dead_ends[end] and (not found or self.compatible(found[-1], token)):
                found.append(token)
                at = end
                if at == len(word):
                    return found
                token = self.longest(word, at)
                continue
            token = self.shorter(token)
            if not token:
                dead_ends[at] = 1
                token = found.pop()
                at -= len(token)

    def ids(self, text: str) -> bytes:
        out = []
        for word in _splitter().findall(text):
            known = self.words.get(word)
            if known is None:
                if len(self.words) >= MEMO_PARTS // 2:
                    self.words.clear()
                tokens = self.tokens(word.encode("utf-8").decode("latin-1"))
                known = np.array([self.ranks[t] for t in tokens], dtype="<u4").tobytes()
                if len(word) <= KEPT_LENGTH:
                    self.words[word] = known
            out.append(known)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that a sequence of little-endian 32-bit ids stands for."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def _splitter() -> regex.Pattern:
    return regex.compile(SPLIT_PATTERN)


@lru_cache(maxsize=2)
def byte_pair_encoder(path: str) -> BytePairEncoder:
    """One encoder per process and rank file."""
    return BytePairEncoder(path)


def encode_texts(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """doc_id and the ids of its whole text. A null text counts as empty; an empty one has no ids.

    Rows stay as they are: repeated ones are encoded again, a null doc_id is kept. Other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pair_encoder(ranks_path(ranks_file))
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                ids = [encoder.encode(text or "") for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, ids binary")


def decode_ids(encoded: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes behind each row's ids, to rows of doc_id and ids."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pair_encoder(ranks_path(ranks_file))
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                decoded = [encoder.decode(ids) for ids in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(decoded, pa.binary())],
                                                 names=["doc_id", "ids", "decoded"])

    kind = dict(encoded.dtypes)["doc_id"]
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids binary, decoded binary")


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode it again, and give the digests of both, to compare with other encoders."""
    return decode_ids(encode_texts(corpus_table(spark, root, "documents"))).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
