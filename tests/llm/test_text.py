"""Text operators against brute force, on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flightsift.llm import bpe, decontamination, html_text, simhash, suffix_dedup, toxicity

DOCUMENTS = "doc_id bigint, text string, kept string, bits string"  # two columns named like results


def rows(*texts):
    return [(i, t, "x", "y") for i, t in enumerate(texts)]


def words(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(n))


ODD = [None, "", " ", "one", "ß\x00\n\t", "🙂" * 40, "a" * 20_000, "tie tie tie", "tie tie tie"]


def test_ids_equal_those_of_tiktoken():
    tiktoken = pytest.importorskip("tiktoken")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)) as file:
        ranks = bpe.read_ranks(file.read())
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    known = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    own, draw = bpe.Vocabulary(ranks), random.Random(3)
    parts = ["a", "the", "  ", "\n", "\x1c", "\x85", "1", "½", "é", "日本", "🙂", "'s", "_", "-", "=", "ing", "abababab"]
    for text in [*(t for t in ODD if t), *("".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(3000))]:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_round_trip_of_odd_texts(spark):
    made = spark.createDataFrame(rows(*ODD), DOCUMENTS).select("text", bpe.round_trip(F.col("text")).alias("r")).collect()
    assert [bytes(r.r.decoded) for r in made] == [(r.text or "").encode() for r in made]


def removed(texts):
    """What stays of each text by the definition, stretch by stretch."""
    first, out = {}, []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if first.setdefault(data[p:p + 50], i) < i:
                gone[p:p + 50] = b"\1" * 50
        out.append((bytes(b for b, g in zip(data, gone) if not g), sum(gone), len([s for s in bytes(gone).split(b"\0") if s])))
    return out


def test_repeats_equal_brute_force(spark, monkeypatch):
    shared = [words(s, 30) for s in range(4)]
    texts = ODD + [words(100 + i, 8) + shared[i % 4][i:] + words(200 + i, 8) + shared[(i + 1) % 4][:60 + i] for i in range(30)]
    monkeypatch.setattr(suffix_dedup, "PIECE", 3000)  # long texts are cut in pieces
    monkeypatch.setattr(suffix_dedup, "RANGE", 2000)
    found = {r.doc_id: r for r in suffix_dedup.remove_repeats(spark.createDataFrame(rows(*texts), DOCUMENTS)).collect()}
    assert len(found) == len(texts)
    for i, expected in enumerate(removed(texts)):
        assert (bytes(found[i].kept), found[i].n_removed, found[i].n_spans) == expected


def test_anchors_take_little_memory_and_do_not_depend_on_blocks(monkeypatch):
    text = np.random.default_rng(1).integers(97, 101, 1_000_000).astype(np.uint8)
    tracemalloc.start()
    found = suffix_dedup._anchors(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * len(text)
    monkeypatch.setattr(suffix_dedup, "BLOCK", len(text))
    assert (found == suffix_dedup._anchors(text)).all()


def test_pipeline_hands_python_few_documents_at_once(spark, monkeypatch, tmp_path):
    spark.range(5000).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    sizes = lambda frames: (frame.assign(id=len(frame)).head(1) for frame in frames)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", lambda spark, docs, folder: docs.mapInPandas(sizes, "id long"))])
    before = spark.conf.get(corpus_pipeline.BATCH_CONF)
    assert [r.id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()] == [1000] * 5
    assert spark.conf.get(corpus_pipeline.BATCH_CONF) == before


def test_pipeline_cuts_repeats_in_one_python_step(spark):
    shared, own = words(1, 30), words(2, 30)
    texts = [None, "", shared, shared, own + "ß" + shared, own + "à" + shared]  # the last two differ in half a character
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id bigint, text string, n_chars int")
    cut = corpus_pipeline.cut_repeats(spark, docs, "")
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2  # packing and cutting; each step more takes a Python worker for every core
    found = {r.doc_id: (r.text, r.n_chars) for r in cut.collect()}
    left = {i: data.decode("utf-8", "replace") for i, (data, *_) in enumerate(removed(texts)) if i > 3}
    assert found == {0: (None, -1), 1: ("", -1), 2: (shared, -1)} | {i: (t, len(t)) for i, t in left.items() if t}


def test_leading_bytes_are_in_text_order():
    data = words(3, 60).encode()
    text, places = np.frombuffer(data, np.uint8), np.arange(len(data) - suffix_dedup.LEAD + 1)
    assert suffix_dedup._leading(suffix_dedup._words(text), places).tolist() == [data[a:a + suffix_dedup.LEAD] for a in places]


def test_fingerprints_and_groups(spark):
    base = words(7, 400)
    texts = ODD + [base, base, base + " end", words(8, 50)]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows(*texts), DOCUMENTS)).collect()}
    assert found[0].bits == found[1].bits == found[2].bits == 0
    assert found[7].component_id == found[8].component_id == 7 and found[10].component_id == 9
    bits = {i: r.bits & (1 << 64) - 1 for i, r in found.items()}
    groups = {i: i for i in bits}
    for _ in bits:
        for i in bits:
            groups[i] = min(groups[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 2)
    assert {i: r.component_id for i, r in found.items()} == groups


def test_similar_fingerprints_finds_every_pair(spark):
    draw = random.Random(1)
    centres = [draw.getrandbits(63) for _ in range(20)]
    bits = sorted({c ^ sum(1 << b for b in draw.sample(range(63), k)) for c in centres for k in (0, 1, 1, 2, 2, 3)})
    found = simhash.similar_fingerprints(spark.createDataFrame(list(enumerate(bits)), "id bigint, bits bigint"))
    assert {tuple(r) for r in found.collect()} == {
        (i, j) for j in range(len(bits)) for i in range(j) if (bits[i] ^ bits[j]).bit_count() <= 2}


def test_leaks_survive_changed_words(spark):
    item = [f"word{i}" for i in range(20)]
    changed = [w if i % 7 else "other" for i, w in enumerate(item)]
    texts = ODD + ["before " + " ".join(item) + " after", " ".join(changed), " ".join(item[:6]), " ".join(reversed(item))]
    benchmark = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, ""), (8, "tie tie tie"), (None, "x")],
                                      "item_id bigint, text string")
    found = decontamination.leaks(spark.createDataFrame(rows(*texts), DOCUMENTS), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(7, 8), (8, 8), (9, 5), (10, 5)]
    assert decontamination.leaks(spark.createDataFrame([], DOCUMENTS), benchmark).count() == 0


def test_every_allowed_change_of_words_is_found():
    size = range(1, 16)
    items = {n: [f"item{n}word{i}" for i in range(n)] for n in size}
    index = decontamination.Index([(n, " ".join(words)) for n, words in items.items()])
    for n in size:
        for changes in range(n // 5 + 2 if n > 4 else 2):
            for changed in itertools.combinations(range(n), changes):
                text = " ".join("other" if i in changed else w for i, w in enumerate(items[n]))
                # of a longer item, the best 13 words count
                share = max(np.mean([i not in changed for i in range(a, a + min(n, 13))]) for a in range(max(1, n - 12)))
                leaked = bool(share >= 0.8 and (n > 4 or not changes))
                assert [x[0] for x in index.overlaps(text)] == [n] * leaked
                assert [x[0] for x in index.overlaps(f"a b c d {text} e")] == [n] * (leaked and n > 4)


def test_toxicity_learns_words_and_their_misspellings(spark):
    # The texts and the insult are made up for this test.
    vocabulary, draw, n = words(1, 400).split(), random.Random(4), 1500
    plain = [" ".join(draw.choices(vocabulary, k=40)) for _ in range(n)]
    texts = [t if i % 3 else t.replace(" ", " grumblefoot ", 1) for i, t in enumerate(plain)]
    documents = spark.createDataFrame(rows(*texts, *ODD), DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(n)] + [(n + 1, None)], "doc_id bigint, toxic int")
    model = toxicity.fit(documents, labels)
    scores = {r[0]: r[1] for r in documents.select("doc_id", toxicity.score(F.col("text"), model)).collect()}
    held = [i for i in range(n) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert np.mean([(scores[i] >= 0.7) == (i % 3 == 0) for i in held]) > 0.97
    clean = [plain[i] for i in held if i % 3]
    assert np.mean([model.score(f"{t} grumblefoott") >= 0.7 for t in clean]) > 0.9
    assert np.mean([model.score(t) >= 0.7 for t in clean]) < 0.05
    assert all(0 <= s <= 1 for s in scores.values()) and scores[n] == scores[n + 1]


def test_toxicity_is_learnt_from_a_tiny_share_of_the_windows(spark, monkeypatch):
    # The texts and the insult are made up for this test.
    monkeypatch.setattr(toxicity, "TRAINING_WINDOWS", 60)
    plain = [words(i, 8) for i in range(50)]
    texts = [" ".join((plain[(i + k) % 50] + (" grumblefoot" * 8 if i % 2 else "")) for k in range(150)) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id bigint, toxic int")
    model = toxicity.fit(spark.createDataFrame(rows(*texts), DOCUMENTS), labels)
    assert model.weights.any() and model.score("grumblefoot " * 8) > model.score(plain[0])


def test_toxicity_hands_few_texts_at_a_time_to_a_worker(spark):
    model = toxicity.Scorer(np.zeros(toxicity.BUCKETS, np.float32), 0.0)
    scored = spark.createDataFrame(rows("some text"), DOCUMENTS).select(toxicity.score(F.col("text"), model))
    plan = scored._jdf.queryExecution().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan  # an Arrow batch holds thousands of texts


PARAGRAPH = "A paragraph with commas, and more than one clause. It has two sentences."


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p></p>", ""), ("a &lt; b", "a < b"),
    (f"<nav><a href=x>Home</a></nav><article><h1>T</h1><p><b>Hi.<br><p>{PARAGRAPH}</article><footer>f</footer>",
     f"T\nHi.\n{PARAGRAPH}"),
    (f"<body><div class=page><div class='top-nav'><a>x</a></div><div><h2>T</h2><p>{PARAGRAPH}<p>{PARAGRAPH}</div>"
     f"<div id=comments><p>{PARAGRAPH}</p></div></div><script>var p='<p>';</script>", f"T\n{PARAGRAPH}\n{PARAGRAPH}"),
    *((f"<body><div class='{name}'><{tag} class='post category-social'><div class=entry-header><h1>T</h1></div><p>{PARAGRAPH}</{tag}>"
       f"<div class=site-footer><p>{PARAGRAPH}</div></div>", f"T\n{PARAGRAPH}")
      for name in ("site-content has-sidebar", "content no-sidebar", "sidebar-right") for tag in ("article", "main")),
    (f"<body><div class='social'><h2>T</h2><p>{PARAGRAPH}<p>{PARAGRAPH}</div><div class=promo><p>{PARAGRAPH}</div>",
     f"T\n{PARAGRAPH}\n{PARAGRAPH}"),
    (f"<body><div><div><p>{PARAGRAPH * 9}</div><div><p>{PARAGRAPH}</div></div>", f"{PARAGRAPH * 9}\n{PARAGRAPH}"),
    (f"<body><ul><li><a href=x>Home</a></ul><h1>T</h1><p>{PARAGRAPH}<p>{PARAGRAPH}<ol><li>One</ol>",
     f"T\n{PARAGRAPH}\n{PARAGRAPH}\nOne"),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


def test_digest_of_ids_is_over_little_endian_numbers(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)) as file:
        ranks = bpe.read_ranks(file.read())
    spark.createDataFrame([(1, "the"), (2, None)], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.ids_sha256 for r in bpe.encoded_documents(spark, str(tmp_path)).collect()}
    assert found == {1: hashlib.sha256(ranks[b"the"].to_bytes(4, "little")).hexdigest(), 2: hashlib.sha256(b"").hexdigest()}
