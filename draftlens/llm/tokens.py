"""Token ids of whole texts under a byte-level BPE vocabulary, memoised by word.

The pre-tokenizer always starts a new word at a space that a visible character follows. A text can therefore be
cut at such spaces and each part encoded alone, with the same ids as the whole text. Corpora repeat most parts, so
an executor process keeps the ids of the parts it has met, up to a fixed number.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How texts are split into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO_PARTS = 500_000
#: Longer parts, such as whole texts without spaces, are not kept, so a memo has a bound in bytes too.
KEPT_LENGTH = 64
WORD_START = re.compile(r" (?=\S)")


def ranks_path(path: str | None = None) -> str:
    """``path`` itself, or the usual file in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def read_ranks(path: str) -> dict[str, int]:
    """Token (its bytes as Latin-1 characters) to rank, from lines of base64 and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in map(bytes.split, lines)}


class WordMemo:
    """Keeps the ids of parts that follow a space, as little-endian 32-bit integers."""

    def __init__(self) -> None:
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """The ids of any text, without the memo."""
        raise NotImplementedError

    def learn(self, parts: set[str]) -> None:
        """Add parts that begin with a visible character and hold no space before another one."""
        for part in parts:
            self.known[part] = self.ids(" " + part)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        first, *rest = text.split(" ")
        new = set(rest).difference(self.known)
        if any(not part or part[0].isspace() for part in new):
            first, *rest = WORD_START.split(text)
            new = set(rest).difference(self.known)
        long = {part: self.ids(" " + part) for part in new if len(part) > KEPT_LENGTH}
        if len(self.known) + len(new) > MEMO_PARTS:
            self.known.clear()
            new = set(rest)
        if new := new.difference(long):
            self.learn(new)
        if long:
            return self.ids(first) + b"".join(long[part] if part in long else self.known[part] for part in rest)
        return self.ids(first) + b"".join(map(self.known.__getitem__, rest))


class TokenizerMemo(WordMemo):
    """Ids by a file of ranks; the names of special tokens are ordinary text."""

    def __init__(self, path: str):
        super().__init__()
        ranks = {token.encode("latin-1"): rank for token, rank in read_ranks(path).items()}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def tokenizer_memo(path: str) -> TokenizerMemo:
    """One memo per process and vocabulary."""
    return TokenizerMemo(path)
