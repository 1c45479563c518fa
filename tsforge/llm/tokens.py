"""Token ids of whole texts through a cache of distinct chunks."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable
from itertools import repeat

import numpy as np

CACHED_CHUNKS = 800_000


class ChunkEncoder:
    """Encodes lists of chunks; each distinct chunk is encoded once while it is cached.

    `encode_new` turns a list of unseen chunks into their lists of ids. The cache
    is emptied when it holds CACHED_CHUNKS chunks, so memory stays bounded.
    """

    def __init__(self, encode_new: Callable[[list[str]], Iterable[list[int]]]):
        self.encode_new = encode_new
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.flat, self.ends = array("I"), array("q", [0])

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offsets of the texts in it."""
        if len(self.index) > CACHED_CHUNKS:
            self.clear()
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        chunks = [c for text in texts for c in text]
        found = np.fromiter(map(self.index.get, chunks, repeat(-1)), np.int64, len(chunks))
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new = list(dict.fromkeys(chunks[i] for i in missing.tolist()))
            for chunk, ids in zip(new, self.encode_new(new), strict=True):
                self.index[chunk] = len(self.ends) - 1
                self.flat.extend(ids)
                self.ends.append(len(self.flat))
            found[missing] = [self.index[chunks[i]] for i in missing.tolist()]
        ends = np.array(self.ends)
        start, length = ends[found], ends[found + 1] - ends[found]
        at = np.concatenate([[0], np.cumsum(length)])
        ids = np.array(self.flat, np.uint32)[np.repeat(start - at[:-1], length) + np.arange(at[-1])]
        return ids, at[np.concatenate([[0], np.cumsum(sizes)])]
