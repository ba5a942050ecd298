"""Token files against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

pytest.importorskip("tokenizers")
if not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")):
    pytest.skip("TOKENIZER_DIR has no tokenizer", allow_module_level=True)

from tokenizers import Tokenizer

from tidepool.llm import archive


@pytest.mark.parametrize("file_bytes", [archive.FILE_BYTES, 3000])
def test_round_trip(spark, tmp_path, monkeypatch, file_bytes):
    """Special tokens in any case, all kinds of white space, accents alone, null texts and ids, a long text, repeated rows."""
    monkeypatch.setattr(archive, "FILE_BYTES", file_bytes)
    rng = random.Random(6)
    texts = [None, "", " \n\t ", "It's <|endoftext|> here", "<|ENDOFTEXT|> İI", "a b\x1cc d\r\ne", "é ́x ÉCOLE Σς", "word " * 20_000, "same", "same"]
    texts += ["".join(rng.choice("abcthe ,.'\nÉ9🙂") for _ in range(rng.randint(0, 200))) for _ in range(200)]
    rows = [(i * 3 - 50, t) for i, t in enumerate(texts)] + [(None, "no id")]
    rng.shuffle(rows)
    archive.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "t"))
    got = archive.read_tokens(spark, str(tmp_path / "t")).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], archive.MODEL))
    start, found = 0, {r.doc_id: r for r in got}
    assert len(got) == len(rows)
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        r = found[doc_id]
        assert np.frombuffer(r.ids, "<u4").tolist() == want, text
        assert (r.start, r.n_tokens) == (start, len(want))
        start += len(want)


def test_no_rows(spark, tmp_path):
    archive.write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "t"))
    assert archive.read_tokens(spark, str(tmp_path / "t")).collect() == []


def test_words_are_encoded_once_whatever_surrounds_them():
    encoder = archive.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], archive.MODEL))
    encoder(pa.array(["Word word, word. (word)\tword!", None, "word2024 2042word", "word's"]))
    assert set(encoder.known) == {"word", ",", ".", "(", ")", "!", "2", "0", "4", "'s"}


@pytest.mark.parametrize("special", [False, True])
def test_ids_equal_the_library(special):
    """Characters that combine with, or split off, their neighbours, in every order."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], archive.MODEL)
    library, encoder, rng = Tokenizer.from_file(path), archive.WordEncoder(path), random.Random(7)
    parts = [*"aeStlLdİΣςÉéñж漢🙂0٣²'’.,;<=>|_-`\u0301\u0338\u0327\u20e3\u212a\u037e\u1fef\u00a0\u2028\u200d\x00\x1c\x7f\x85\t\n\r ", "'s", "'LL", "the", "  "]
    if special:
        parts += ["<|endoftext|>", "<|STARTOFTEXT|>", "<|startoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(20_000)]
    if not special:
        texts = [t.replace("<|", "") for t in texts]
    ids, counts = encoder(pa.array(texts))
    for text, got in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert got.tolist() == library.encode(text, add_special_tokens=False).ids, text
