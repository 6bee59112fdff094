"""Encoding in fragments against the tokenizers library, on texts that the tests make up."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from flightsift.llm import bpe_fragments

PARTS = ["a", "the", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "à", "1", "½", "é", "日本", "🙂", "'s", "'", "!", "_", "=",
         "ing", "abababab", "<|endoftext|>", "<|end", "\r\n", "\x00"]
ODD = [None, "", " ", "à la", "<|endoftext|><|endoftext|>", "tie tie", "tie tie", "a" * 30_000, "ab" * 20_000 + " x"]


@pytest.fixture(scope="module")
def content():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe_fragments.VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(content):
    return pytest.importorskip("tokenizers").Tokenizer.from_str(content)


def test_equals_the_library(content, library):
    own, draw = bpe_fragments.Encoder(content), random.Random(3)
    for text in [*(t for t in ODD if t), *("".join(draw.choices(PARTS, k=draw.randint(0, 60))) for _ in range(5000))]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_no_token_reaches_across_a_cut(content):
    own = bpe_fragments.Encoder(content)
    for token in own.ids:
        text = token.decode("utf-8", "ignore")
        if text.encode() == token:
            assert len(own.fragments(text)) == 1
    assert own.fragments("one two  three, à la\n x") == ["one", " two", "  three,", " à la\n", " x"]


def test_documents(spark, tmp_path, library):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id bigint, text string, ids string")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    for r in bpe_fragments.encoded_documents(spark, str(tmp_path)).collect():
        text = ODD[r.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert rows.limit(0).select(bpe_fragments.round_trip(F.col("text"))).count() == 0
