"""Words and word shingles of whole Arrow text columns as 64-bit hashes.

A word is a run of bytes other than space and 0x09-0x0D; A-Z count as a-z.
Everything works on the column's UTF-8 buffer: a word's hash is a difference
of prefix sums, so no Python object is made per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEPARATORS = (0x20, *range(0x09, 0x0E))
BLOCK = 1 << 20  # bytes hashed at a time; longer words are hashed on their own
BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_IS_SPACE = np.isin(np.arange(256), SEPARATORS)
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_SLOTS = mix(np.arange(1000, 1064, dtype=np.uint64)) | np.uint64(1)
_POWERS: list[np.ndarray] = []


def _powers() -> list[np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64, made once per process."""
    if not _POWERS:
        for b in (BASE, pow(BASE, -1, 1 << 64)):
            p = np.full(BLOCK + 1, b, np.uint64)
            p[0] = 1
            _POWERS.append(np.cumprod(p))
    return _POWERS


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets in them; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offs = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[offs[0]:offs[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offs - offs[0]


def slices(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text each; a longer text is a range of its own."""
    _, offs = text_buffer(column)
    a = 0
    while a < len(column):
        b = max(a + 1, int(np.searchsorted(offs, offs[a] + size, "right")) - 1)
        yield a, min(b, len(column))
        a = b


def word_spans(raw: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of words in each row."""
    word = ~_IS_SPACE[raw]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = offs[(offs > 0) & (offs < len(raw))]
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offs))


def word_counts(column: pa.Array) -> np.ndarray:
    """Number of words in each text."""
    return np.concatenate([np.zeros(0, np.int64), *(word_spans(*text_buffer(column[a:b]))[2] for a, b in slices(column))])


def word_hashes(column: pa.Array, head: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, or of their first ``head`` bytes, and the number of words in each row."""
    raw, offs = text_buffer(column)
    starts, ends, counts = word_spans(raw, offs)
    if head < BLOCK:
        ends = np.minimum(ends, starts + head)
    out = np.empty(len(starts), np.uint64)
    power, inverse = _powers()
    a = 0
    while a < len(starts):
        lo = starts[a]
        b = int(np.searchsorted(ends, lo + BLOCK, "right"))
        if b <= a:
            word = raw[lo:ends[a]].tobytes().lower()
            out[a] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            a += 1
            continue
        seg = _CODES[raw[lo:ends[b - 1]]]
        total = np.zeros(len(seg) + 1, np.uint64)
        np.cumsum(seg * power[:len(seg)], out=total[1:])
        s, e = starts[a:b] - lo, ends[a:b] - lo
        out[a:b] = mix((total[e] - total[s]) * inverse[s])
        a = b
    return out, counts


def windows(words: np.ndarray, counts: np.ndarray, offsets: tuple[int, ...], whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words at ``offsets`` from each position that a row has them all for.

    With ``whole_if_short``, a row with some words but too few yields one hash
    of its whole sequence.  Returns the hashes in row order and their number per row.
    """
    span = offsets[-1] + 1
    n = np.maximum(counts - span + 1, 0)
    row_start = np.cumsum(counts) - counts
    if len(words) >= span:
        h = np.zeros(len(words) - span + 1, np.uint64)
        for slot, j in enumerate(offsets):
            h += words[j:j + len(h)] * _SLOTS[slot]
    else:
        h = np.zeros(0, np.uint64)
    at = np.repeat(row_start - (np.cumsum(n) - n), n) + np.arange(n.sum())
    h = h[at]
    if whole_if_short and (short := np.flatnonzero((counts > 0) & (counts < span))).size:
        own = np.array([(words[row_start[r]:row_start[r] + counts[r]] * _SLOTS[:counts[r]]).sum(dtype=np.uint64)
                        + np.uint64(counts[r]) for r in short], np.uint64)
        h = np.insert(h, (np.cumsum(n) - n)[short], own)
        n[short] = 1
    return mix(h ^ np.uint64(len(offsets))), n


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    for a, b in slices(column):
        h, n = windows(*word_hashes(column[a:b]), tuple(range(size)), whole_if_short=True)
        end = 0
        for k in n:
            start, end = end, end + int(k)
            s = np.sort(h[start:end])
            yield s[np.concatenate(([True], s[1:] != s[:-1]))] if k > 1 else s
