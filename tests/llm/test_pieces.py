"""Ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import os
import random

import pytest

pytest.importorskip("sentencepiece")
if not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")):
    pytest.skip("TOKENIZER_DIR has no model", allow_module_level=True)

from tidepool.llm import pieces


def test_equals_library(spark):
    """Runs of spaces, line breaks, unknown characters, repeated syllables, words of thousands of characters, and null."""
    rng = random.Random(4)
    texts = ["", " ", "  a  b ", "▁x▁▁y", "\n\n\t", "漢字 ê𝄞 🙂🙂", "thethethe " * 3, "ab" * 2500, "".join(rng.choice(["the", "ing", "str", "a", "Q7"]) for _ in range(4000)), "nul \0 byte", "same", "same"]
    texts += ["".join(rng.choice("abthe in\n▁é🙂.,0 ") for _ in range(rng.randint(0, 150))) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id int, text string").selectExpr("*", "'own' AS ids", "1 AS decoded")
    got = {r.doc_id: r for r in pieces.decode(pieces.encode(docs)).collect()}
    assert got == {r.doc_id: r for r in pieces.encode(docs, decoded=True).collect()}
    library = pieces.piece_model(pieces.model_path()).library
    assert len(got) == len(texts) + 1 and got[-1].ids == [] and got[-1].decoded == ""
    for i, t in enumerate(texts):
        assert got[i].ids == library.encode(t), t
        assert got[i].decoded == library.decode(library.encode(t))


def test_no_rows(spark):
    assert pieces.decode(pieces.encode(spark.createDataFrame([], "doc_id int, text string"))).collect() == []
