"""Hashed character n-grams of whole texts, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Characters hashed at a time, so that a very long text needs no more memory than this.
BLOCK = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def hashed_character_ngrams(text: str, sizes: Sequence[int], bits: int) -> Iterator[np.ndarray]:
    """The hashes, ``bits`` bits each, of every run of characters of ``text`` for each size.

    A character is a code point, so a run is as long in every script. Yields arrays in
    blocks that together hold each n-gram once per occurrence.
    """
    for at in range(0, len(text), BLOCK):
        points = np.frombuffer(text[at : at + BLOCK + max(sizes) - 1].encode("utf-32-le"), "<u4").astype(np.uint64)
        for size in sizes:
            count = min(BLOCK, len(points) - size + 1)
            if count <= 0:
                continue
            code = np.full(count, size, np.uint64)
            for i in range(size):
                code = (code ^ points[i : count + i]) * _FACTOR
                code ^= code >> np.uint64(32)
            yield ((code * _FACTOR) >> np.uint64(64 - bits)).astype(np.uint32)
