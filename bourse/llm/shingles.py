"""Hashed word shingles of many texts at once, with numpy.

Words are runs of bytes other than the six ASCII white-space characters, with A-Z in lower case.
A word's hash is a polynomial over its bytes taken from one running sum over the whole batch, so no Python
object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
#: Texts are joined up to this many bytes; a longer text is a batch of its own.
BATCH_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _hashed(raw: list[bytes], width: int) -> Iterator[np.ndarray]:
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    space = _SPACE[data]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.where(space, np.uint64(0), _BYTE[data] * up[: len(data)]), out=sums[1:])
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    edge = edge if space[0] else np.insert(edge, 0, 0)
    starts, ends = edge[0::2][: len(edge) // 2], edge[1::2]
    words = mixed((sums[ends] - sums[starts]) * down[starts])
    borders = np.cumsum([0, *(len(x) + 1 for x in raw)])
    first = np.searchsorted(starts, borders)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for j in range(width):
        runs = (runs + words[j : j + len(runs)]) * _BASE
    runs = mixed(runs)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            whole = np.uint64(b - a)
            for w in words[a:b]:
                whole = (whole ^ w) * _BASE
            yield mixed(np.array([whole], np.uint64))
        else:
            yield np.empty(0, np.uint64)


def shingle_sets(texts, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order.

    A text with fewer than ``width`` words has one shingle, its whole word sequence. A null or wordless
    text has none.
    """
    with np.errstate(over="ignore"):
        held, size = [], 0
        for text in texts:
            raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
            if held and size + len(raw) > BATCH_BYTES:
                yield from _hashed(held, width)
                held, size = [], 0
            held.append(raw)
            size += len(raw) + 1
        if held:
            yield from _hashed(held, width)
