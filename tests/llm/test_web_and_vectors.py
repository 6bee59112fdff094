"""URL rules, web archives, components and embeddings against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from flightsift.llm import arc, neighbours, url_filter
from flightsift.llm.components import connected_components


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://net/x", "http://A.NET/", "http://net", "http://a.example.net/en/1?x#y", "http://planet/",
            "https://example.com/de/", "https://example.com/den", "http://x.org/fr/a/b", "http://x.org/fr/a/b", "a://b.net://c/"]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, rules).collect()}
    assert len(found) == len(urls) and found[0] == ("", "", None, "allow")
    for i, url in enumerate(urls):
        if url and "://" in url:
            rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
            host, slash, path = rest.partition("/")
            host, path = host.lower(), slash + path
            fits = [(h + p, v) for h, p, v in url_filter.RULES if ("." + host).endswith("." + h) and path.startswith(p)]
            assert found[i] == (host, path, *max(fits, key=lambda x: len(x[0]), default=(None, "allow")))


def test_of_equally_long_rules_the_longer_host_decides(spark):
    pages = spark.createDataFrame([(1, "http://x.com/a/1"), (2, "http://y.com/a/1")], "page_id int, url string")
    rules = spark.createDataFrame([("com", "/a/", "block"), ("x.com", "/", "allow")], "host string, path string, verdict string")
    assert {r.page_id: r.rule for r in url_filter.judge(pages, rules).collect()} == {1: "x.com/", 2: "com/a/"}


def archive(version, *records):
    more = " 200 - - 0 f.arc" if version == 2 else ""
    body = f"{version} 0 test\n{' '.join(arc.FIELDS[str(version)])}\n\n".encode()
    out = f"filedesc://f.arc 0.0.0.0 20200102030405 text/plain {len(body)}\n".encode() + body + b"\n"
    for key, payload in records:
        block = f"HTTP/1.1 200 OK\r\n{arc.KEY_HEADER}: {key}\r\n\r\n".encode() + payload
        out += f"http://a b/{key} 192.0.2.1 20200102030405 text/html{more} {len(block)}\n".encode() + block + b"\n"
    return bytearray(out)


def test_archives_round_trip(spark, tmp_path):
    odd = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n\r\n"
    files = [("one", archive(1, (3, odd), (1, b""), (2, b"x"))), ("two", archive(2, (0, odd), (4, b""), (5, b"\n\n")))]
    captures = arc.with_revisits(arc.convert(spark.createDataFrame(files, "path string, content binary")))
    arc.write_warcs(captures, str(tmp_path / "warc"))
    found = {r.key: r for r in arc.read_warcs(spark, str(tmp_path / "warc")).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in found.items()} == {
        0: ("response", None, len(odd)), 3: ("revisit", 0, len(odd)), 1: ("response", None, 0), 4: ("revisit", 1, 0),
        2: ("response", None, 1), 5: ("response", None, 2)}
    assert bytes(found[0].payload) == odd and found[3].payload_digest == arc.digest(odd)
    assert found[2].date == "2020-01-02T03:04:05Z" and found[2].uri == "http://a b/2"


def test_damaged_archives_are_refused():
    with pytest.raises(ValueError):
        list(arc.arc_records(bytes(archive(1, (1, b"abc")))[:-3], "f"))
    with pytest.raises(ValueError):
        list(arc.arc_records(b"not an archive\n", "f"))


def test_components(spark):
    draw = random.Random(2)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 440)]
    least = {x: x for link in links for x in link}
    for _ in range(50):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {x: c for x, c in least.items() if x != c}


def test_embedding_links(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 16))
    vectors = [(c + draw.normal(size=16) * 0.2).astype(np.float32).tolist() for c in centres for _ in range(15)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, vectors[3], vectors[3]]
    rows = [(i, v, 0) for i, v in enumerate(vectors + odd)]
    found = {r.vec_id: r for r in neighbours.near_duplicates(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, n_links int")).collect()}
    usable = [*range(len(vectors)), len(rows) - 2, len(rows) - 1]
    unit = np.array([rows[i][1] for i in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    truth = dict(zip(usable, (linked.sum(1) - 1).tolist()))
    assert {i: r.n_links for i, r in found.items()} == {i: truth.get(i, 0) for i in range(len(rows))}
    assert found[len(rows) - 1].component_id == found[3].component_id
    assert all(found[i].kept for i in range(len(vectors), len(rows) - 2))


def test_links_between_crowded_groups(spark):
    draw = np.random.default_rng(6)
    centres = np.eye(32)[:2] + [[0.0] * 32, [2.5] + [0.0] * 31]  # at a cosine of 0.93
    vectors = [(c / np.linalg.norm(c) + draw.normal(size=32) * 0.004).tolist() for c in centres for _ in range(60)]
    found = neighbours.near_duplicates(spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>"))
    assert {(r.n_links, r.component_id) for r in found.collect()} == {(119, 0)}


def test_crossings_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CROWD", 7)  # several balls a component, and several chunks of balls
    draw = np.random.default_rng(7)
    vectors = np.concatenate([c + draw.normal(size=(12, 8)) * 0.25 for c in draw.normal(size=(30, 8))])
    rows = [(i // 12, i, v.tolist()) for i, v in enumerate(vectors)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = {(i // 12, j // 12) for i, j in zip(*np.nonzero(unit @ unit.T >= 0.9)) if i // 12 < j // 12}
    found = neighbours._crossings(spark.createDataFrame(rows, "component_id bigint, id bigint, vector array<double>"))
    assert pairs and {tuple(r) for r in found.collect()} == pairs
