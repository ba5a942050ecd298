"""Token ids of all documents in compressed files that give access to single documents.

A file holds, little-endian:

    8 bytes   "TOKENS01"
    32 bytes  SHA-256 of the dictionary
    4 int64   place of the file among all, documents, tokens, bytes per id (2 or 4)
    4 arrays  for each document: doc_id, 1 if it has one, tokens, end of its frame (int64 each)
    frames    a Zstandard frame for each document's ids

All frames share one dictionary, trained on the ids of a bounded sample, so
that even a short document compresses well on its own.  Files are in ascending
doc_id order, as are the documents in each.  Spark's writer commits them, so a
repeated task leaves no second copy; it also ends each file with a line feed.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ..session import scratch_dir
from .chunks import ChunkEncoder
from .stage import staged
from .words import SEPARATORS, slices, text_buffer

MODEL, END = "word_bpe_49k.json", 2
MAGIC, FILE_BYTES, TEXT_BYTES = b"TOKENS01", 8 << 20, 4 << 20
DICTIONARY_BYTES, SAMPLE_DOCUMENTS, SAMPLE_BYTES = 64 << 10, 2000, 8 << 10


def _cuts() -> np.ndarray:
    """Whether a chunk can start at the second of two neighbouring bytes, by their kinds."""
    cut = np.zeros((8, 8), bool)
    cut[[SPACE, DIGIT]] = cut[:, DIGIT] = cut[LETTER, [MARK, APOSTROPHE]] = cut[MARK, LETTER] = True
    cut[:, SPACE] = False
    return cut.ravel()


PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE, DIGIT, LETTER, MARK, APOSTROPHE, HIGH = range(6)  # an apostrophe can belong to the letters after it, a byte of a longer character to anything
_KINDS = np.array([SPACE if b in SEPARATORS else HIGH if b > 127 else DIGIT if chr(b).isdigit() else LETTER if chr(b).isalpha()
                   else APOSTROPHE if b == ord("'") else MARK for b in range(256)], np.uint8)
_CUTS, _LOWER = _cuts(), np.frombuffer(bytes(range(256)).lower(), np.uint8)


class WordEncoder(ChunkEncoder):
    """Encoder of text columns for tokenizers that drop white space.

    If the tokenizer ignores case and splits by ``PATTERN``, chunks are its words, digits
    and runs of other characters as far as single bytes tell them apart; else they are
    the runs between white space.  Words of lower-case letters below U+0800, and the full stop
    or comma after them, pass its normalisation and splitting unchanged, so they go
    straight to its merge model; other chunks take the whole way.
    """

    def __init__(self, path: str):
        self.tokenizer = tokenizer = Tokenizer.from_file(path)
        steps = [x for part, kind in ((tokenizer.normalizer, "normalizers"), (tokenizer.pre_tokenizer, "pretokenizers")) if part
                 for x in json.loads(part.__getstate__()).get(kind, [])]
        self.direct = [x["type"] for x in steps] == ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] and steps[3]["pattern"] == {"Regex": PATTERN}
        two_bytes = "".join(map(chr, range(0x80, 0x800)))  # how the tokenizer spells the bytes of these letters
        self.spelled = dict(zip(two_bytes.encode(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(two_bytes)[0][0]))
        super().__init__(self._cut, self._encode)

    def _encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        merge, direct, spelled = self.tokenizer.model.tokenize, self.direct, self.spelled
        ends = {c: [t.id for t in merge(c)] for c in ".,"}
        found: list[list[int]] = []
        for chunk in chunks:
            word = chunk[:-1] if chunk[-1:] in ends else chunk
            if direct and word.isalpha() and word.islower() and (word.isascii() or max(word) < "\u0800" and is_normalized("NFC", word)):
                ids = [t.id for t in merge(word if word.isascii() else word.encode().decode("latin-1").translate(spelled))]
                found.append(ids if word is chunk else ids + ends[chunk[-1]])
            else:
                found.append(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        return np.array(list(chain.from_iterable(found)), np.int32), np.array(list(map(len, found)), np.int64)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The chunks of all texts in a row, and their number in each text."""
        raw, offs = text_buffer(texts)
        kind = _KINDS[raw]
        start, kept = np.zeros(len(raw), bool), kind != SPACE
        if self.direct and b"<|" not in raw.tobytes():  # the text of a special token has to stay whole and keep its case
            start[1:] = _CUTS[kind[:-1] * np.uint8(8) + kind[1:]]
            raw = _LOWER[raw]
        else:
            start[1:] = kept[1:] & ~kept[:-1]
        first = offs[:-1][np.diff(offs) > 0]
        start[first] = kept[first]
        ends = np.append(np.flatnonzero(start[kept]), np.count_nonzero(kept)).astype(np.int32)
        chunks = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(raw[kept]))
        return chunks, np.diff(np.searchsorted(np.flatnonzero(start), offs))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text; null reads as empty."""
        chunks, sizes = self.split(texts)
        chunks = chunks.dictionary_encode()
        return self.join(self.find(chunks.dictionary.to_numpy(False).tolist())[chunks.indices.to_numpy()], sizes)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder, loaded once per process."""
    return WordEncoder(path)


def _documents(path: str, texts: pa.Array, end: int) -> Iterator[np.ndarray]:
    """The ids of each text with the end id."""
    for a, b in slices(texts, TEXT_BYTES):
        ids, counts = word_encoder(path)(texts[a:b])
        ends = np.cumsum(counts)
        yield from np.split(np.insert(ids, ends, end), (ends + np.arange(1, len(ends) + 1))[:-1])


def train_dictionary(docs: DataFrame, model: str, end: int = END) -> bytes:
    """A dictionary from the first ``SAMPLE_BYTES`` of the ids of at most ``SAMPLE_DOCUMENTS`` documents."""
    chosen = docs.select("doc_id").filter("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS).distinct()

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([ids.astype("<u2").tobytes()[:SAMPLE_BYTES] for ids in _documents(model, batch["text"], end)], pa.binary())], ["ids"])

    samples = [r.ids for r in docs.join(F.broadcast(chosen), "doc_id").select("text").mapInArrow(serialize, "ids binary").limit(SAMPLE_DOCUMENTS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sorted(samples)).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on; their own bytes serve as well
        return b"".join(sorted(samples))[-DICTIONARY_BYTES:]


def pack(place: int, documents: list[tuple[int | None, int, bytes]], dictionary: bytes, width: int) -> bytes:
    """One file of ``(doc_id, tokens, frame)``."""
    index = np.array([[d or 0 for d, _, _ in documents], [d is not None for d, _, _ in documents], [n for _, n, _ in documents],
                      np.cumsum([len(f) for _, _, f in documents])], "<i8")
    head = np.array([place, len(documents), index[2].sum(), width], "<i8")
    return b"".join([MAGIC, hashlib.sha256(dictionary).digest(), head.tobytes(), index.tobytes(), *(f for _, _, f in documents)])


def unpack(content: bytes) -> tuple[bytes, np.ndarray, np.ndarray, int]:
    """Dictionary hash, head, index and start of the frames."""
    if content[:8] != MAGIC:
        raise ValueError("not a token file")
    head = np.frombuffer(content, "<i8", 4, 40)
    return content[8:40], head, np.frombuffer(content, "<i8", 4 * head[1], 72).reshape(4, -1), 72 + 32 * int(head[1])


def write_tokens(docs: DataFrame, path: str, model: str | None = None, end: int = END) -> None:
    """Write the ids of ``docs(doc_id, text)`` below ``path``; a null text has only the end id, a null doc_id comes first.

    ``model`` is a tokenizer file that every executor can open.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    width = 2 if Tokenizer.from_file(model).get_vocab_size() <= 1 << 16 and end < 1 << 16 else 4
    dictionary = train_dictionary(docs, model, end)

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        place, size, documents = TaskContext.get().partitionId() << 32, 0, []

        def file() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([pack(place, documents, dictionary, width)], pa.binary())], ["content"])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), _documents(model, batch["text"], end)):
                frame = compress(ids.astype(f"<u{width}").tobytes())
                documents.append((doc_id, len(ids), frame))
                size += len(frame) + 32
                if size >= FILE_BYTES:
                    yield file()
                    place, size, documents = place + 1, 0, []
        if documents:
            yield file()

    order = ["doc_id", F.xxhash64("text")]
    (docs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(files, "content binary")
     .select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(f"{path}/tokens"))
    docs.sparkSession.createDataFrame([(bytearray(dictionary),)], "dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document below ``path``.

    ``start`` counts the tokens of all documents before it; ``ids`` are little-endian unsigned 32-bit integers.
    """
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()[0])
    files = spark.read.format("binaryFile").load(f"{path}/tokens").filter("length > 0").select("path", "content")

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(c.as_buffer(), "<i8", 4, 40) for c in batch["content"]]
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array([int(h[0]) for h in found], pa.int64()), pa.array([int(h[2]) for h in found], pa.int64())], ["path", "place", "tokens"])

    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(files.mapInArrow(heads, "path string, place long, tokens long")
                    .select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before")), "token-starts")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        for batch in batches:
            for content, base in zip(batch["content"], batch["before"].to_pylist()):
                content = content.as_buffer().to_pybytes()
                digest, head, (ids, named, tokens, ends), at = unpack(content)
                if digest != hashlib.sha256(dictionary).digest():
                    raise ValueError("the file was written with another dictionary")
                start = base + np.cumsum(tokens) - tokens
                frames = np.append(0, ends) + at
                for a in range(0, len(ids), 1000):
                    part = slice(a, a + 1000)
                    values = [np.frombuffer(expand(content[x:y]), f"<u{head[3]}").astype("<u4").tobytes() for x, y in zip(frames[part], frames[a + 1:a + 1001])]
                    yield pa.RecordBatch.from_arrays([pa.array(ids[part], pa.int64(), mask=named[part] == 0), pa.array(start[part]), pa.array(tokens[part]), pa.array(values, pa.binary())],
                                                     ["doc_id", "start", "n_tokens", "ids"])

    return files.join(starts, "path").select("content", "before").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of every document, read the files back, and return each document's place and checksum."""
    path = scratch_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
