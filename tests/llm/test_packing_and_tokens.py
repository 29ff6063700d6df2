"""Token ids against the tokenizers library; packing against its own promises."""

import os
from base64 import b64encode
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from draftlens.llm import bpe, packing
from draftlens.llm.tokens import ranks_path, tokenizer_memo

# Texts made up for these tests.
TEXTS = ["", "a", "  two  spaces ", "don't stop\n\n now", "\x1c odd \x85 blanks", "漢字 🙂 été", "<|endoftext|> x",
         "=" * 3000, "ab" * 900, "word " * 400, None]


def expected_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_both_encoders_give_the_merges_ids_and_decode_exactly():
    memo, encoder = tokenizer_memo(ranks_path()), bpe.byte_pair_encoder(ranks_path())
    for text in filter(None, TEXTS):
        ids = np.array(expected_ids(text), dtype="<u4").tobytes()
        assert memo.encode(text) == ids
        assert encoder.encode(text) == ids
        assert encoder.decode(ids) == text.encode("utf-8")


def test_packed_lengths_hold_every_piece_once_and_fill_sequences():
    draw = np.random.default_rng(1)
    for most in (12, 60, 100):
        counts = Counter(draw.integers(1, most, 400).tolist())
        runs = packing.pack_lengths(counts, 100)
        held = Counter()
        for run in runs:
            assert sum(n * k for n, k in run.slots) <= 100
            for n, k in run.slots:
                held[n] += k * run.sequences
        assert held == counts
        least = -(-sum(n * k for n, k in counts.items()) // 100)
        assert sum(r.sequences for r in runs) <= max(least * 1.1, least + 1) or most == 100


def test_dominance_takes_a_perfect_partner_and_leaves_open_cases():
    left = np.bincount([70, 30, 20, 10], minlength=101)
    assert packing.dominating_companions(left, 70) == (30,)
    assert packing.dominating_companions(np.bincount([60, 15, 14, 5, 4], minlength=101), 60) is None


def test_sequences_rebuild_the_documents(spark):
    rows = [(i, text, i * 2) for i, text in enumerate(TEXTS)] + [(None, "no id", 0), (3, TEXTS[3], 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    sequences = packing.packed_sequences(docs, capacity=64).collect()
    assert all(len(r.ids) == sum(r.lengths) <= 64 for r in sequences)
    assert sum(len(r.ids) for r in sequences) == sum(len(expected_ids(text)) + 1 for _, text, _ in rows)
    pieces = packing.pack_documents(docs, capacity=64).where("doc_id = 7").orderBy("piece").collect()
    assert all(p.length == 64 for p in pieces[1:])
    assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces[:-1])]).tolist()


def test_ids_take_no_more_room_than_the_vocabulary_needs(spark, tmp_path):
    docs = spark.createDataFrame([(1, "word " * 400)], "doc_id long, text string")
    piece = packing.tokenized_pieces(docs, ids_as=packing.id_type()).first()
    assert len(piece.ids) == 2 * piece.length
    assert np.frombuffer(piece.ids, dtype="<u2").tolist() == [*expected_ids("word " * 400), packing.END_OF_DOCUMENT]
    # A made-up vocabulary with an id that two bytes cannot hold.
    large = tmp_path / "large.tiktoken"
    large.write_text("".join(f"{b64encode(bytes([i])).decode()} {i if i != 97 else 70_000}\n" for i in range(256)))
    assert packing.id_type(str(large)) == "<u4"
    packed = packing.packed_sequences(docs.limit(1).selectExpr("doc_id", "'abc' AS text"), ranks_file=str(large)).first()
    assert packed.ids == [70_000, 98, 99, packing.END_OF_DOCUMENT]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none).count() == 0
    assert bpe.decode_ids(bpe.encode_texts(none)).count() == 0
