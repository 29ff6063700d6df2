"""Repeated passages and near duplicates against brute force on made-up texts."""

import numpy as np

from draftlens.llm import near_duplicates, repeats
from draftlens.llm.hash_sets import hash_set, in_set


def words(seed, n):
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, 5000, n)]


def check_against_all_windows(spark, texts):
    """Compare with looking up every run of thirteen words in all earlier documents."""
    rows = [(i, " \n".join(t), "kept", 0) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edges string, n_words int")
    found = {r.doc_id: r for r in repeats.remove_repeats(docs.repartition(3)).collect()}
    first = {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - 12):
            first.setdefault(tuple(texts[i][at:at + 13]), i)
    for i, text in texts.items():
        gone = {w for at in range(len(text) - 12) if first[tuple(text[at:at + 13])] < i for w in range(at, at + 13)}
        assert found[i].text.split() == [w for at, w in enumerate(text) if at not in gone]
        assert (found[i].n_words, found[i].n_removed, found[i].edges) == (len(text), len(gone), "kept")
        assert sum(s.end - s.first for s in found[i].removed) == len(gone)
    return sum(r.n_removed for r in found.values())


def test_repeated_passages_match_brute_force(spark):
    passage = words(1, 40)
    assert check_against_all_windows(spark, {
        5: words(2, 30) + passage + words(3, 9), 2: passage[:20] + words(4, 30), 9: words(5, 5) + passage, 11: passage[3:15],
        12: [], 13: passage, 20: passage[:13], 21: ["same"] * 50, 22: ["same"] * 30})


def test_passages_that_branch_everywhere_match_brute_force(spark):
    """Texts put together from a few passages of any length share words in many ways, within and between texts."""
    draw = np.random.default_rng(12)
    parts = [words(50 + i, int(n)) for i, n in enumerate(draw.integers(3, 40, 12))]
    texts = {int(i): [w for p in draw.integers(0, 12, draw.integers(0, 12)) for w in parts[p]] for i in draw.permutation(150)}
    assert check_against_all_windows(spark, texts) > 1000


def test_odd_rows_keep_what_is_theirs(spark):
    text = " ".join(words(3, 20))
    rows = [(1, text), (1, text), (None, text), (2, None), (2, text), (2, text + " more"), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.text, r.n_removed) for r in repeats.remove_repeats(docs).collect() if r.text is not None)
    assert found == [(0, text, 0), (1, "", 20), (1, "", 20), (2, "", 20), (2, "more", 20), (3, "", 0)]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_only_words_with_the_right_hash_are_removed():
    data = b"one two three four"
    one = repeats.Block([data], 3)
    good, _ = one.hashes(np.array([0]), np.array([3]))
    good = good.view(np.int64) >> 32
    for hashes, expected in ((good, [3]), (good + 1, [])):
        _, firsts, ends = repeats.covered_words(data, np.array([0]), np.array([3]), hashes)
        assert (ends - firsts).tolist() == expected


def test_near_duplicates_match_brute_force(spark):
    base = words(6, 300)
    edited = [[*base[:at], "changed", *base[at + 1:]] for at in (50, 120, 200, 280)]
    texts = [base, *edited, words(7, 300), words(8, 300), base[:150] + words(9, 150), ["short"], ["short"], [], []]
    rows = [(i, " ".join(t) or None, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group string")
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 10}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_copies_link_in_a_group_with_a_third_of_all_rows(spark):
    base = words(10, 300)
    texts = [base]
    for i in range(99):
        at = {int(a) for a in np.random.default_rng(100 + i).integers(5, 90, 3) + [0, 100, 200]}
        texts.append([f"changed{i}" if place in at else word for place, word in enumerate(base)])
    texts += [words(1000 + i, 300) for i in range(200)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {**dict.fromkeys(range(100), 0), **{i: i for i in range(100, 300)}}


def test_large_buckets_lose_no_link(spark, monkeypatch):
    """Sixty pairs of near copies that all share half of their words, so that they meet in the same large buckets."""
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 2)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 25)
    shared, texts = words(20, 200), []
    for i in range(60):
        text = shared + words(2000 + i, 60)
        texts += [text, [*text[:230], "changed", *text[231:]]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {i: i - i % 2 for i in range(120)}


def test_no_task_gets_more_than_a_small_set_needs(spark):
    """Sets of few members travel to every task again and again, so they must not take the room of large ones."""
    codes = np.random.default_rng(5).integers(-2**63, 2**63 - 1, 1000)
    members = hash_set(spark.createDataFrame([(int(c),) for c in codes], "code long"), "code")
    assert members.nbytes <= 2**17 and in_set(members, codes.view(np.uint64)).all()
    assert in_set(members, np.random.default_rng(6).integers(0, 2**63, 100_000, dtype=np.uint64) * 2).mean() < 0.01


def test_components_join_long_chains(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(20)] + [(30, 31)], "a long, b long")
    groups = {r.id: r.group for r in near_duplicates.connected(links).collect()}
    assert groups == {**dict.fromkeys(range(21), 0), 30: 30, 31: 30}
