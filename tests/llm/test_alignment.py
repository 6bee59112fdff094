"""Alignment of two tokenizers against a plain version, on texts that the tests make up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from flightsift.llm import alignment

ODD = [None, "", " ", "tie tie", "tie tie", "a ▁b", "née <|endoftext|> <0x41>", "\x00\r\n\t  x", "=" * 997 + "-" * 500,
       "日本語の文", "\U0001F642" * 30, "ﬁ Ω café", " word" * 4000]


def plain(texts):
    """Every link written out; the libraries' ids are cut into groups where both sides end together."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    from flightsift.llm.bpe_fragments import byte_letters

    folder, letters = os.environ["TOKENIZER_DIR"], byte_letters()
    a_side = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    spelt = lambda p: bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
    made, holders = [], Counter()
    for text in texts:
        groups = []
        if text:
            ids = a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)
            tokens = ([bytes(letters[c] for c in a_side.id_to_token(i)) for i in ids[0]], [spelt(b_side.id_to_piece(i)) for i in ids[1]])
            if b"".join(tokens[0]) == b"".join(tokens[1]) == (" " + text).encode():
                ends = [list(accumulate(map(len, side))) for side in tokens]
                start = [0, 0]
                for end in sorted(set(ends[0]) & set(ends[1])):
                    stop = [e.index(end, s) + 1 for e, s in zip(ends, start)]
                    groups.append((ids[0][start[0]:stop[0]], ids[1][start[1]:stop[1]]))
                    start = stop
        links = Counter((a, b) for x, y in groups for a in x for b in y)
        holders.update(links.keys())
        made.append((groups, links))
    best = defaultdict(int)
    for (a, _), n in holders.items():
        best[a] = max(best[a], n)
    out = []
    for groups, links in made:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), sum(links.values()),
                    sum(n for pair, n in links.items() if holders[pair] == best[pair[0]]),
                    sum(n * holders[pair] for pair, n in links.items()),
                    hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return out


def test_equals_a_plain_version(spark, tmp_path, monkeypatch):
    pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    draw = random.Random(9)
    parts = ["a", "the", "ing ", " ", "  ", "\n", "1", "2024", "é", "日本", "\U0001F642", "'s", "!", "_", "==", "Straße", "xyzzy"]
    texts = ODD + ["".join(draw.choices(parts, k=draw.randint(1, 80))) for _ in range(300)]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, n_a int, pairs string").repartition(3) \
        .write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(alignment, "SLICE_BYTES", 3000)
    found = {r.doc_id: tuple(r)[1:] for r in alignment.document_alignments(spark, str(tmp_path)).collect()}
    expected = dict(enumerate(plain(texts)))
    assert found == expected
    assert sum(r[3] > r[2] for r in found.values()) > 100  # groups of several tokens occur


def test_no_documents_and_no_tokens(spark):
    rows = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id bigint, text string")
    assert alignment.align_documents(rows.limit(0)).count() == 0
    assert {tuple(r) for r in alignment.align_documents(rows).collect()} == {(i, 0, 0, 0, 0, "", 0, 0) for i in (None, 1)}
