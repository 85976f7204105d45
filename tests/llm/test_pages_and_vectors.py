"""Archives, URL policy, vector search, shards and licences on small tables with odd rows."""

import base64
import hashlib
import random
from collections import Counter

import numpy as np

from courtline.llm.components import connected_components
from courtline.llm.licences import licence_notices
from courtline.llm.sharding import fill_table, place_rows, write_shards
from courtline.llm.url_policy import Rule, judge_urls, page_links
from courtline.llm.vector_search import quantized, top_k
from courtline.llm.warc import assemble_captures, read_archives, write_archives


def test_archive_round_trip(spark, scratch):
    pages = [(1, "http://a/", "<p>é</p>"), (2, "http://b/\r\nX: y", "<p>é</p>"), (3, None, None), (4, "http://d/", ""),
             (5, "http://e/", "one\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\ntwo\n"), (6, "http://f/", "WARC/1." * 3),
             (7, "http://g/", "x" * 200_000), (7, "http://g/", "x" * 200_000), (None, "http://h/", "<p>é</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    write_archives(table, f"{scratch}/warc", date="2024-01-01T00:00:00Z")
    rows = assemble_captures(read_archives(spark, f"{scratch}/warc")).collect()
    assert len(rows) == len(pages)
    by_id = {r.capture_id: r for r in rows}
    for r in rows:
        page_id = r.metadata.fields.get("page_id")
        html = next((h or "").encode() for i, _, h in pages if str(i) == str(page_id))
        assert r.response.payload_bytes == len(html)
        assert r.response.payload_digest == base64.b32encode(hashlib.sha1(html).digest()).decode()
        assert r.request.type == "request"
        if r.response.type == "response":
            assert bytes(r.response.payload) == html
        else:
            assert r.response.payload is None and by_id[r.response.refers_to].response.payload_digest == r.response.payload_digest
    assert Counter(r.metadata.fields.get("page_id") for r in rows if r.response.type == "revisit") == Counter(["2", "4", "7", None])


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (201, 200), (200, 201)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}


def test_blocks_reach_aliases_but_explicit_allows_win(spark):
    rules = [Rule("bad.com/", "block"), Rule("bad.com/good/", "allow"), Rule("fine.org/", "allow")]
    link = '<html><LINK href="{}" rel=canonical>'.format
    pages = [(1, "http://a.com/x", link("http://bad.com/y")), (2, "http://b.com/", '<meta http-equiv="refresh" content="0; URL=http://a.com/x#top">'),
             (3, "http://c.com/", link("//fine.org/")), (4, "http://c.com/p?q", link("http://sub.BAD.com/")), (5, "http://sub.bad.com/good/1", None),
             (6, None, "x"), (7, "no scheme", link("/r")), (8, "HTTP://D.com/", link("http://c.com/")), (9, "http://notbad.com", ""), (9, "http://notbad.com", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = judge_urls(table, page_links(table), rules, ["page_id"]).collect()
    assert Counter((r.page_id, r.verdict) for r in rows) == Counter(
        [(1, "block"), (2, "block"), (3, "allow"), (4, "block"), (5, "allow"), (6, "allow"), (7, "allow"), (8, "allow"), (9, "allow"), (9, "allow")])
    assert {r.page_id: (r.host, r.path, r.rule) for r in rows}[5] == ("sub.bad.com", "/good/1", "bad.com/good/")


def test_top_k_equals_full_comparison(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.integers(-3, 4, 6).tolist()) for i in range(120)] + [(200, [1, 2]), (201, []), (None, [1] * 6)]
    table = spark.createDataFrame([(i, [x / 256 for x in v]) for i, v in vectors] + [(300, None), (301, [float("nan")]), (302, [None, 1.0])],
                                  "vec_id long, embedding array<double>").repartition(5)
    weights = quantized(table)
    kept = [(i, np.pad(v, (0, 6 - len(v)))) for i, v in vectors if i is not None]
    want = {(q, rank + 1, i, -s) for q, x in kept if q % 50 == 0
            for rank, (s, i) in enumerate(sorted((-int(x @ y), i) for i, y in kept if i != q)[:5])}
    for block in (4096, 2):
        got = top_k(weights, weights.filter("vec_id % 50 = 0"), 5, block)
        assert {tuple(r) for r in got.collect()} == want
    assert top_k(weights.limit(0), weights, 5).count() == 0


def test_shards_are_even_stable_and_complete(spark, scratch):
    names = [f"s{i}" for i in range(10)]
    before, after = fill_table(names, 1009), fill_table(names[:-1], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after)) < 1009 * 0.35
    rows = [(i % 50 or None, f"t{i}", "mine") for i in range(500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    placed = place_rows(table, ["doc_id"], names).collect()
    assert len({(r.row.doc_id, r.shard) for r in placed}) == 50 and all(r.row.shard == "mine" for r in placed)
    written = write_shards(table, f"{scratch}/shards", ["doc_id"], names)
    assert sorted(map(str, written.collect())) == sorted(map(str, placed))
    assert write_shards(table.limit(0), f"{scratch}/none", ["doc_id"], names).count() == 0


def test_licence_notices(spark):
    docs = [(1, "Some text.\nReleased under the MIT License.\nMore."), (2, "He lost his driving licence. It was late."), (3, None), (4, ""),
            (5, "Ask for permission to enter."), (6, "Intro. This work is licensed under the GNU General Public License, version 2. End."),
            (7, "Licensed under CC BY-NC 3.0."), (7, "Licensed under CC BY-NC 3.0."), (8, "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0")]
    found = licence_notices(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted((r.doc_id, r.family) for r in found.collect()) == [(1, "mit"), (6, "gpl"), (7, "creative-commons"), (7, "creative-commons"), (8, "apache")]


def test_notices_that_the_classifier_was_not_shown(spark):
    """Precision and recall on held-out sentences, most of them without the word licence."""
    granted = [("Text is available under CC BY-SA 4.0.", "creative-commons"), ("Released under GPLv3.", "gpl"), ("Distributed under Apache-2.0.", "apache"),
               ("SPDX: GPL-2.0-only", "gpl"), ("This project uses the MPL 2.0 license", "mpl"), ("You can use this library under the MIT license.", "mit"),
               ("All photos are published under CC BY 4.0.", "creative-commons"), ("The source is distributed under the GNU General Public License.", "gpl"),
               ("This file is licensed under the BSD-3-Clause license.", "bsd"), ("Code released under the ISC License.", "isc")]
    other = ["He lost his driving licence.", "Ask for permission to enter.", "She works at MIT.", "All rights reserved.", "Mit.", "The cat sat under the table.",
             "The general public was not allowed in.", "They released the hostages under pressure.", "An Apache helicopter landed.", "The commons voted again.",
             "Terms and conditions apply.", "The software crashed twice.", "Available under the counter.", "A license to kill.", "", "..."]
    texts = [t for t, _ in granted] + other
    found = {r.doc_id: r.family for r in licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    right = sum(found.get(i) == family for i, (_, family) in enumerate(granted))
    assert right >= 9 and right / len(found) >= 0.9, {texts[i]: f for i, f in found.items()}
    assert licence_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
