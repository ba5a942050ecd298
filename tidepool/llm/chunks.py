"""Token ids of whole texts from the ids of their distinct chunks."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

KEPT_CHUNKS = 550_000


class ChunkEncoder:
    """Encodes each distinct chunk once and puts texts together from a bounded memory of them.

    ``split`` cuts a text into chunks that its tokenizer treats on their own;
    ``encode`` returns the ids of many chunks in a row and the number for each.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.split, self.encode = split, encode
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text."""
        parts = [self.split(t) for t in texts]
        return self.join(self.find(list(chain.from_iterable(parts))), np.array([len(p) for p in parts], np.int64))

    def find(self, chunks: list[str]) -> np.ndarray:
        """The place of each chunk in the memory, where new ones are added; good until the next call."""
        if len(self.known) > KEPT_CHUNKS:
            self.forget()
        at = list(map(self.known.get, chunks))
        if missing := [i for i, k in enumerate(at) if k is None]:
            new = list(dict.fromkeys(chunks[i] for i in missing))
            ids, counts = self.encode(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
            for i in missing:
                at[i] = self.known[chunks[i]]
        return np.array(at, np.int64)

    def join(self, at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunks at these places, and the number of ids of each text of ``sizes`` chunks."""
        start, count = self.ends[at], self.ends[at + 1] - self.ends[at]
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(start - ends[:-1], count) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum(sizes)])])
