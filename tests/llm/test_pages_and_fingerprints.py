"""Url rules, archives and fingerprints on small made-up rows."""

import base64
import gzip
import hashlib
import io

import numpy as np
import pytest

from draftlens.llm import fingerprints, url_rules, warc
from draftlens.session import work_path

URLS = {
    1: ("http://a.Example.com/en/x?q#f", "example.com/en/", "block"), 2: ("https://www.example.com/en/", "www.example.com/en/", "allow"),
    3: ("http://x.net/es/1", "net/es/", "block"), 4: ("http://x.net", None, "allow"), 5: ("http://notexample.com/en/", "com/", "allow"),
    6: (None, None, "allow"), 7: ("no scheme", None, "allow"), 8: ("http://com/a", "com/", "allow"),
}


def test_rules_decide_by_the_longest_fit(spark):
    rows = [(i, url, "h") for i, (url, _, _) in URLS.items()] + [(100 + i, f"http://h{i}.org/{i}", "h") for i in range(500)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.PAGE_RULES).collect()}
    assert {i: found[i] for i in URLS} == {i: (rule, verdict) for i, (_, rule, verdict) in URLS.items()}
    assert all(found[100 + i] == (None, "allow") for i in range(500))


def test_long_hosts_give_few_keys(spark):
    host = "a." * 20_000 + "example.com"
    assert len(url_rules.candidate_keys(host, "/en/", [1, 4], 3)) == 6
    pages = spark.createDataFrame([(1, f"http://{host}/en/"), (2, "http://" + "." * 9_000)], "page_id long, url string")
    found = {r.page_id: r.rule for r in url_rules.judge_urls(pages, url_rules.PAGE_RULES).collect()}
    assert found == {1: "example.com/en/", 2: None}


def test_cascade_is_exact_over_its_universe(spark):
    parts = spark.createDataFrame([(f"h{i}.org", "/") for i in range(3000)], "host string, path string")
    listed = [f"h{i}.org/" for i in range(0, 3000, 7)]
    cascade = url_rules.build_cascade(parts, listed, [1])
    keys = [f"h{i}.org/" for i in range(3000)] + ["org/"]
    assert cascade.holds(url_rules.key_hashes(keys)).tolist() == [k in set(listed) for k in keys]


def test_archives_round_trip(spark):
    rows = [(1, "http://a/ b", "same"), (2, "http://b", "same"), (3, None, None), (4, "http://c", "é" * 300_000), (5, "x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, work_path(spark, "warc-test"))
    found = {r.page_id: r for r in warc.read_archives(archives, keep_payload=True).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 5), 4: ("response", None), 5: ("response", None)}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert found[i].intact and found[i].payload_bytes == len(payload)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert found[4].payload == ("é" * 300_000).encode()


def test_damaged_and_cut_archives_are_noticed():
    member = warc.record(1, "http://a", b"payload", None, "2024-01-01T00:00:00Z")
    packed = warc.zlib.decompress(member, wbits=31).replace(b"payload\r\n", b"pAyload\r\n")
    packer = warc.zlib.compressobj(wbits=31)
    damaged = packer.compress(packed) + packer.flush()
    assert [r["intact"] for r in warc.read_records(io.BytesIO(member + damaged))] == [True, False]
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(member[:-30])))


def test_archives_of_other_writers_are_read():
    def member(fields: dict[str, str], block: bytes) -> bytes:
        head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": str(len(block))}).items())
        return gzip.compress(f"WARC/1.0\r\n{head}\r\n".encode() + block + b"\r\n\r\n")

    # Made-up records as crawlers write them: no page numbers, and not every header.
    name, http = "<urn:uuid:6b1f8a3e-0000-4000-8000-000000000001>", "application/http; msgtype="
    digest = base64.b32encode(hashlib.sha1(b"<p>").digest()).decode()
    archive = b"".join([
        member({"WARC-Type": "warcinfo", "WARC-Record-ID": name, "Content-Type": "application/warc-fields"}, b"software: x\r\n"),
        member({"WARC-Type": "request", "WARC-Target-URI": "http://a/", "Content-Type": http + "request"}, b"GET / HTTP/1.1\r\n\r\n"),
        member({"WARC-Type": "response", "WARC-Target-URI": "http://a/", "Content-Type": http + "response",
                "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": "md5:0"}, b"HTTP/1.1 200 OK\r\n\r\n<p>"),
        member({"WARC-Type": "revisit", "WARC-Refers-To": name, "WARC-Payload-Digest": f"sha1:{digest}",
                "Content-Type": http + "response"}, b"HTTP/1.1 200 OK\r\n\r\n"),
        member({"WARC-Type": "metadata"}, b""),
    ])
    rows = list(warc.read_records(io.BytesIO(archive), keep_payload=True))
    assert [(r["record_type"], r["payload"], r["payload_bytes"]) for r in rows] == [
        ("warcinfo", b"software: x\r\n", 13), ("request", b"", 0), ("response", b"<p>", 3), ("revisit", b"", None), ("metadata", b"", 0)]
    assert all(r["intact"] and r["page_id"] is None and r["refers_to"] is None for r in rows)
    assert rows[2]["payload_digest"] == rows[3]["payload_digest"] == digest


def test_fingerprints_survive_edits_and_each_text_meets_the_next(spark):
    draw = np.random.default_rng(4)
    texts = {i * 3: " ".join(map(str, draw.integers(0, 10**6, 400))) for i in range(30)} | {1000: None, 1001: "", 1002: "é"}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, block int")
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    ids = sorted(texts)
    assert set(found) == set(ids)
    for i, after in zip(ids, [*ids[1:], ids[0]], strict=True):
        own, other = texts[i] or "", texts[after] or ""
        cut = len(own) // 4
        assert found[i].edited_sha256 == hashlib.sha256((own[:len(own) - cut] + other[:cut]).encode()).hexdigest()
        if len(own) > 1000:
            assert found[i].near_edited > 0.65 and found[i].near_next < 0.1
    shifted = fingerprints.fingerprint("new start " + texts[0])
    assert fingerprints.containment(fingerprints.fingerprint(texts[0]), shifted) > 0.9
    assert fingerprints.compare_with_edits(docs.limit(0)).count() == 0
