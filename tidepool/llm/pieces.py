"""SentencePiece BPE encoding in vectorised merge rounds, and decoding.

A text falls apart into words that no piece of the vocabulary crosses, and a word
wherever no piece holds its two neighbouring characters.  The
symbols of all new words lie in one flat array.  A round finds each word's best
pair by a segmented minimum over pair ranks, merges it at all its places in all
words at once, from the left, and closes the gaps; words without a pair leave the
array.  The ids equal those of the sentencepiece library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from sentencepiece import SentencePieceProcessor

from .chunks import ChunkEncoder

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
_NONE = np.int64(1 << 62)


class PieceModel:
    """Merge tables of a byte-fallback BPE model without text normalisation."""

    def __init__(self, path: str):
        self.library = sp = SentencePieceProcessor(model_file=path)
        size = sp.get_piece_size()
        plain = [i for i in range(size) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        ids = {sp.id_to_piece(i): i for i in plain}
        self.bytes = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if any(SPACE in p.lstrip(SPACE) for p in ids) or not all(map(sp.is_byte, self.bytes.tolist())) or sp.encode(" ﬁ ", out_type=str) != [SPACE * 2, *sp.encode("ﬁ", out_type=str)[1:], SPACE]:
            raise ValueError("only models with byte fallback, no normalisation and no piece across words are supported")
        self.size = size
        self.char = np.arange(0x110000, dtype=np.int64) + size  # a character outside the vocabulary stands for itself
        self.char[:128] = self.bytes[:128]
        for p, i in ids.items():
            if len(p) == 1:
                self.char[ord(p)] = i
        rank = {s: r for r, s in enumerate(sorted({sp.get_score(i) for i in plain}, reverse=True))}
        merges = {}
        for p, i in ids.items():
            for k in range(1, len(p)):
                a, b = (ids.get(x, int(self.char[ord(x)]) if len(x) == 1 else None) for x in (p[:k], p[k:]))
                if a is not None and b is not None:
                    merges[a << 32 | b] = (rank[sp.get_score(i)], i)
        self.pairs = np.array(sorted(merges), np.int64)
        self.ranks, self.merged = np.array([merges[k] for k in self.pairs.tolist()], np.int64).T
        inside = {(p[k], p[k + 1]) for p in ids for k in range(len(p) - 1)}
        self.inside = np.array(sorted(int(self.char[ord(a)]) << 32 | int(self.char[ord(b)]) for a, b in inside), np.int64)
        self.alone = self._lone_merges()
        self.encode = ChunkEncoder(_words, self._merge)

    def _lone_merges(self) -> np.ndarray:
        """Merges whose result can form a pair of the same or a better rank with a neighbour.

        The library would go on with that pair before the next place, so such
        a merge takes one place a round.  A neighbour that had a better pair
        with the part next to it would have been merged before, and does not count.
        """
        made = np.argsort(self.merged, kind="stable")
        alone = np.zeros(len(self.pairs), bool)
        left, right = self.pairs >> 32, self.pairs & 0xFFFFFFFF
        for inner, outer, follows in ((left, right, True), (right, left, False)):
            first, last = (np.searchsorted(self.merged[made], inner, side) for side in ("left", "right"))
            entry = np.repeat(np.arange(len(inner)), last - first)
            merge = made[np.arange(len(entry)) - np.repeat(np.cumsum(last - first) - last, last - first)]
            early = self.ranks[entry] <= self.ranks[merge]
            entry, merge = entry[early], merge[early]
            before = self._look_up(right[merge], outer[entry]) if follows else self._look_up(outer[entry], left[merge])
            alone[merge[(before < 0) | (self.ranks[before] >= self.ranks[merge])]] = True
        return alone

    def _look_up(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Index of each pair's merge, or -1."""
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, at, -1)

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words in a row, each with a space before it, and their number."""
        symbol = self.char[np.frombuffer((SPACE + SPACE.join(words)).encode("utf-32-le"), np.uint32)]
        sizes = np.array([len(w) + 1 for w in words])
        key = symbol[:-1] << 32 | symbol[1:]
        cut = self.inside[np.minimum(np.searchsorted(self.inside, key), len(self.inside) - 1)] != key
        cut[np.cumsum(sizes)[:-1] - 1] = True
        word = np.append(0, np.cumsum(cut))  # the parts of words are merged like words
        whole = np.repeat(np.arange(len(words)), sizes)[np.append(True, cut)]
        merge = np.append(np.where(word[1:] == word[:-1], self._look_up(symbol[:-1], symbol[1:]), -1), -1)
        out_symbol, out_word = [], []
        while len(symbol):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            rank = np.where(merge >= 0, self.ranks[merge], _NONE)
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(symbol))))
            open_ = best < _NONE
            out_symbol.append(symbol[~open_])
            out_word.append(word[~open_])
            at = self._places(np.flatnonzero(open_ & (rank == best)), merge, word)
            symbol[at] = self.merged[merge[at]]
            keep = open_
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            symbol, word, merge = symbol[keep], word[keep], merge[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            after = np.minimum(changed + 1, len(symbol) - 1)
            merge[changed] = np.where((after > changed) & (word[after] == word[changed]), self._look_up(symbol[changed], symbol[after]), -1)
        symbol, word = np.concatenate(out_symbol), np.concatenate(out_word)
        order = np.argsort(word, kind="stable")
        symbol, word = symbol[order], word[order]
        if (odd := np.flatnonzero(symbol >= self.size)).size:
            spelled = [chr(c).encode() for c in (symbol[odd] - self.size).tolist()]
            times = np.ones(len(symbol), np.int64)
            times[odd] = [len(b) for b in spelled]
            wide = np.repeat(symbol >= self.size, times)
            symbol, word = np.repeat(symbol, times), np.repeat(word, times)
            symbol[wide] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        return symbol.astype(np.int32), np.bincount(whole[word], minlength=len(words))


    def _places(self, at: np.ndarray, merge: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Those of the places of each word's best pair that one round can merge."""
        if (alone := self.alone[merge[at]]).any():
            of = word[at]
            at = at[np.append(True, of[1:] != of[:-1]) | ~np.isin(of, of[alone])]
        start = np.append(True, at[1:] != at[:-1] + 1)[:len(at)]  # overlapping places: every other one, from the left
        return at[(at - at[start][np.cumsum(start) - 1]) % 2 == 0]


def _words(text: str) -> list[str]:
    """The words of a text, each without the one space that begins it."""
    if "  " in text or text[:1] == " " or SPACE in text:
        return [w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))]
    return text.split(" ") if text else []


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """The model, loaded once per process."""
    return PieceModel(path)


def model_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def _portions(column: pa.Array, rows: int = 512) -> Iterator[tuple[int, pa.Array]]:
    for a in range(0, len(column), rows):
        yield a, column[a:a + rows]


def encode(docs: DataFrame, model: str | None = None, decoded: bool = False) -> DataFrame:
    """``docs`` with the ids of its ``text`` in ``ids`` instead; a null or empty text has none.

    With ``decoded`` the same pass also adds the column of ``decode``, which
    saves a second Python process for each task.  ``model`` is a file that
    every executor can open.
    """
    path, made = model_path(model), ["ids", "decoded"] if decoded else ["ids"]
    others = [c for c in docs.columns if c not in ("text", *made)]
    docs = docs.select(*others, F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, texts in _portions(batch["text"]):
                ids, counts = piece_model(path).encode(texts.fill_null("").to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids, pa.int32()))
                columns = [lists, _decoded(path, lists)] if decoded else [lists]
                yield pa.RecordBatch.from_arrays([*(batch[c][a:a + len(texts)] for c in others), *columns], [*others, *made])
        piece_model(path).encode.forget()  # Spark may keep this process for other work
        pa.default_memory_pool().release_unused()

    schema = docs.select(*others).schema.add("ids", ArrayType(IntegerType()))
    return docs.mapInArrow(run, schema.add("decoded", "string") if decoded else schema)


def _decoded(path: str, ids: pa.Array) -> pa.Array:
    return pa.array(piece_model(path).library.decode([x or [] for x in ids.to_pylist()]), pa.string())


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded`` with the text that its ``ids`` stand for in ``decoded``; null ids give an empty text."""
    path, columns = model_path(model), [c for c in encoded.columns if c != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, ids in _portions(batch["ids"]):
                yield pa.RecordBatch.from_arrays([*(batch[c][a:a + len(ids)] for c in columns), _decoded(path, ids)], [*columns, "decoded"])

    return encoded.select(*columns).mapInArrow(run, encoded.select(*columns).schema.add("decoded", "string"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    coded = encode(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), decoded=True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
