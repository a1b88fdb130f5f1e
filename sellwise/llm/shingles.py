"""Word shingles of texts as sorted sets of 64-bit hashes, in numpy.

Words are runs of bytes other than space, tab and the line and page breaks
``\\n \\v \\f \\r``; A-Z count as a-z. A text's set holds its distinct runs of
``width`` words; a text with fewer words has its whole sequence as the one
member, and a text without words has an empty set.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word. Prefix sums give the hash of any stretch."""
    raw = np.frombuffer(data, dtype=np.uint8)
    space = _SPACE[raw]
    edge = np.flatnonzero(np.diff(space, prepend=True, append=True))
    start, end = edge[::2], edge[1::2]
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[raw] * _powers(_BASE, len(raw)), out=sums[1:])
    return start, mix((sums[end] - sums[start]) * _powers(_INVERSE, len(raw))[start])


def _block_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    data = b" ".join(texts).lower() + b" "
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    start, word = _word_hashes(data)
    bounds = np.searchsorted(start, begins)
    runs = np.full(max(0, len(word) - width + 1), width, dtype=np.uint64)
    for k in range(width):
        runs = mix(runs + word[k : k + len(runs)])
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= width:
            own = np.sort(runs[a : b - width + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            one = np.full(min(1, b - a), b - a, dtype=np.uint64)
            for k in range(a, b):
                one = mix(one + word[k])
            sets.append(one)
    return sets


def shingle_sets(texts: Sequence[bytes | None], width: int) -> list[np.ndarray]:
    """The sorted set of each text; null counts as empty."""
    sets: list[np.ndarray] = []
    block: list[bytes] = []
    size = 0
    for text in texts:
        block.append(text or b"")
        size += len(block[-1])
        if size >= _BLOCK:
            sets += _block_sets(block, width)
            block, size = [], 0
    return sets + (_block_sets(block, width) if block else [])


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, on full sets."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return common > 0 and 100 * common >= percent * (len(both) - common)
