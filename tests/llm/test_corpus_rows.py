"""Operators that judge or place single rows, on small rows made up for the tests."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.llm import packing, quality, secrets, sharding, url_filter, warc
from tillroll.operators import components

PAGES = "page_id long, url string, html string, key string"


def test_archive_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "STRETCH", 300)
    rows = [(1, "http://a.org/x", "same", "k"), (2, "http://b.a.org/y?q", "same", None), (3, None, None, None), (4, "no host", "", None),
            (5, "http://a.org/x", "ü\r\n\r\nHTTP\n" * 50, None), (5, "http://a.org/x", "ü\r\n\r\nHTTP\n" * 50, None), (None, "http://c.org", "same", "k")]
    folder = f"{tmp_path}/archive"
    index = warc.write_archive(spark.createDataFrame(rows, PAGES), folder)
    got = warc.read_archive(index, folder).collect()
    assert len(got) == len(rows)
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    kept = {1: 2, 3: 4, None: 2}
    want = Counter((i, len((t or "").encode()), digest(t), "revisit" if i in kept else "response", kept.get(i)) for i, _, t, _ in rows)
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == want
    assert {bytes(r.payload).decode() for r in got if r.page_id == 5} == {rows[4][2]}
    assert sorted(r.page_id for r in warc.look_up(index, folder, "org,a)/x").collect()) == [1, 5, 5]
    assert warc.look_up(index, folder, "org,a)/none").count() == 0
    assert warc.read_archive(warc.write_archive(spark.createDataFrame([], PAGES), folder), folder).count() == 0


def test_url_rules_and_aliases(spark):
    canonical = '<LINK href="/new" rel="canonical">'
    rows = [
        (1, "http://X.example.org/es/a", None, None), (2, "https://example.org/en/17", None, None), (3, "http://example.org?x", None, None),
        (4, "http://shop.com/de/1", canonical, None), (5, "http://www.shop.com/new?utm_source=a", "", None), (6, "http://shop.com/other", None, None),
        (7, None, None, None), (8, "shop.com/de/", None, None), (9, "http://m.com/fr/1", '<link rel=canonical href="http://m.com/both">', None),
        (10, "http://m.com/de/1", '<meta http-equiv="refresh" content="0; url=http://m.com/both">', None), (11, "http://m.com/both", "", None),
        (12, "http://notexample.org/es/", None, None), (6, "http://shop.com/other", None, None),
        (13, "http://www.com/de/1", '<link rel=canonical href="/all">', None), (14, "http://www.com/all", "", None), (15, "http://m.com/all", "", None),
    ]
    got = url_filter.judge_pages(spark.createDataFrame(rows, PAGES), url_filter.SITE_RULES).collect()
    assert sorted(((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got), key=str) == sorted([
        (1, "x.example.org", "/es/a", "example.org/es/", "block"), (2, "example.org", "/en/17", "example.org/en/1", "block"),
        (3, "example.org", "", None, "allow"), (4, "shop.com", "/de/1", "com/de/", "block"), (5, "www.shop.com", "/new", None, "block"),
        (6, "shop.com", "/other", None, "allow"), (6, "shop.com", "/other", None, "allow"), (7, "", "", None, "allow"), (8, "", "", None, "allow"),
        (9, "m.com", "/fr/1", "com/fr/", "allow"), (10, "m.com", "/de/1", "com/de/", "block"), (11, "m.com", "/both", None, "allow"),
        (12, "notexample.org", "/es/", "org/", "allow"), (13, "www.com", "/de/1", "com/de/", "block"), (14, "www.com", "/all", None, "block"),
        (15, "m.com", "/all", None, "allow")], key=str)
    assert url_filter.judge_pages(spark.createDataFrame([], PAGES), url_filter.SITE_RULES).count() == 0


def test_components_equal_brute_force(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(35)] + [(100 + i, 101 + i) for i in range(30)] + [(None, 3), (4, 4)]
    group = {i: i for e in edges for i in e}
    for a, b in edges:
        if a is not None:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()))
    ends = {i for a, b in edges if a is not None and a != b for i in (a, b)}
    assert got == {i: group[i] for i in ends}


def test_shards_move_only_into_a_new_one(spark):
    key = spark.range(20_000)
    weights = [1.0, 2.0, 1.0]
    now, grown = (sharding.rendezvous_shard(F.col("id"), w) for w in (weights, [*weights, 1.0]))
    rows = key.select(now.alias("now"), grown.alias("grown")).collect()
    assert {r.grown for r in rows if r.grown != r.now} == {3}
    share = Counter(r.now for r in rows)
    assert math.isclose(share[1] / len(rows), 0.5, abs_tol=0.02)
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.col("id"), [1.0, 0.0])


def test_slots_are_gapless(spark):
    rows = [(i % 7, None if i % 3 else i, i % 2) for i in range(500)]
    got = sharding.with_slots(spark.createDataFrame(rows, "a long, cell long, shard int"), "shard", ["a"], per_cell=20).collect()
    for shard in (0, 1):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(250))


def brute_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    n = Counter(triples)
    repeated = {i + k for i, t in enumerate(triples) if n[t] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed


def test_text_measures_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", "  \n\t ", "a", "ü|😀 #b\n\n ü|😀 #b\n", "a " * 90] + [
        "".join(rng.choice(["a", "b", "ß", "*"]) + rng.choice(["", " ", "  ", "\n", "\x0b", " "]) for _ in range(rng.randint(1, 300))) for _ in range(60)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = quality.text_measures(spark.createDataFrame(rows, "doc_id long, text string, lines string").select("doc_id", "text")).collect()
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == brute_measures(texts[r.doc_id]), texts[r.doc_id]


def test_unusual_texts_score_low(spark):
    rng = random.Random(6)
    prose = lambda: " ".join(a + b for a, b in zip(*(rng.choices(["lake", "stone", "wind", "grass", "river", "moss"], k=80) for _ in "ab")))
    junk = lambda: " ".join(a + b for a, b in zip(*(rng.choices(["###", "|", "%%%x", "!!", "<br>", "***"], k=80) for _ in "ab")))
    rows = [(i, prose() if i % 5 else junk(), "k", "w") for i in range(100)] + [(200, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, words string")
    trusted = spark.createDataFrame([(i,) for i in range(1, 40) if i % 5] + [(None,)], "doc_id long")
    judged = {r.doc.doc_id: r.kept for r in quality.judge(docs, trusted).collect()}
    assert judged == {i: bool(i % 5) and i < 200 for i in judged} and len(judged) == 101
    assert {r.score for r in quality.judge(docs, trusted.limit(0)).collect()} == {0.0}
    assert quality.judge(docs.limit(0), trusted).count() == 0


def test_copies_dont_make_good_text_unusual(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    page = lambda: "\n".join(" ".join(rng.choices(words, k=20)) for _ in range(5))
    copied = page()
    near = [f"{copied}\nnumber {i}" for i in range(50)]
    rows = list(enumerate([page() for _ in range(200)] + [copied] * 50 + near))
    trusted = spark.createDataFrame([(i,) for i in range(100)], "doc_id long")
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string"), trusted).collect()
    assert len(judged) == 300 and all(r.kept for r in judged if r.doc.doc_id >= 200)


# All credentials below are made up for the tests.
SECRET_TEXTS = {
    0: "ü😀 password = 'abcdef12' and AKIA" + "A1" * 8 + " end",
    1: "token=token:abcdefgh TOKEN: \"zz\" api_key=" + "0a" * 14,
    2: "shared secret:copied-example", 3: "shared secret:copied-example", 4: None, 5: "",
    6: "only here Ab3" + "xY9_" * 9 + " x", 7: "f" * 23 + " " + "f" * 24,
}


def base_spans(text):
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text or "", re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return sorted(found)


def test_secrets_by_owner(spark, tmp_path):
    rows = [(i, t, f"owner{i}", "en", "x") for i, t in SECRET_TEXTS.items()]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string, lang string, spans string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = secrets.secret_scan(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        spans = base_spans(SECRET_TEXTS[r.doc_id])
        text = ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert r.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3))
    assert {r.doc_id: r.n_live for r in got} == {0: 2, 1: 2, 2: 0, 3: 0, 4: 0, 5: 0, 6: 1, 7: 1}
    clean = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert clean[0] == "ü😀 [secret]' and [secret] end" and clean[2] == SECRET_TEXTS[2] and clean[4] is None
    assert secrets.redact(docs.limit(0)).columns == docs.columns


def test_packing_places_every_id_once(spark, tmp_path):
    ranks = tmp_path / "bytes.tiktoken"
    ranks.write_text("".join(f"{base64.b64encode(bytes([i])).decode()} {i + 2}\n" for i in range(256)))
    rng = random.Random(8)
    texts = [None, "", "x" * 700, "<|endoftext|>"] + ["".join(rng.choices("ab é", k=rng.randint(0, 90))) for _ in range(200)]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, length int"), str(ranks), 64).collect()
    docs, sequences = {}, {}
    for r in got:
        docs.setdefault(r.doc_id, []).append((r.start, r.length, bytes(r.ids)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [258] if text == "<|endoftext|>" else [b + 2 for b in (text or "").encode()]
        want = b"".join(i.to_bytes(4, "little") for i in [*ids, 1])
        assert b"".join(p[2] for p in sorted(docs[i])) == want
        assert all(4 * start == sum(len(q[2]) for q in docs[i] if q[0] < start) for start, _, _ in docs[i])
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert sorted(sequences) == list(range(len(sequences)))
    assert zlib.crc32(b"") == 0 and packing.pack(spark.createDataFrame([], "doc_id long, text string"), str(ranks)).count() == 0


def test_ids_equal_those_of_the_published_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    encode = packing.load_encoder(f"{folder}/byte_bpe_50k.tiktoken")
    published = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    gap = " " * 1_100_000
    texts = ["", "It's 12 o'clock,  née\n\n x", "a<|endoftext|>b <|endoftext|>", gap, "a" + gap, gap + "b", "one" + gap + "two \n" + "\n\t" * 40_000 + "3",
             "\u00a0" * 60_000 + "x", "a" * 300_000]
    for text in texts:
        assert encode(text).tolist() == published.encode(text, add_special_tokens=False).ids, text[:20]
