"""Suffix arrays of byte shards by induced sorting, in numpy.

A shard holds several byte strings, each followed by a separator that sorts
below every byte. Suffixes are classified as smaller (S) or larger (L) than
their right neighbour; the substrings between leftmost-smaller (LMS)
positions are named in order, the string of names is sorted recursively by
renaming pairs of names, and two linear scans over the byte buckets induce
the order of all other suffixes. Every scan works on whole buckets at once,
so its Python steps number a few per byte value and run length.

The order is exact to ``depth`` bytes, which is all that finding repeats of
that length needs; suffixes equal to that depth stay in any order.
"""

from __future__ import annotations

import numpy as np

SEPARATOR = 0
_INDEX_BITS = 21  # three numbers of this size fit one 64-bit sort key


def join_strings(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The shard text of ``parts`` (every byte raised by one, so that 0 is the
    separator) and where each part starts in it. UTF-8 never holds 255."""
    text = np.frombuffer(b"\xff".join(parts) + b"\xff", dtype=np.uint8) + np.uint8(1)
    sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) + 1
    return text, np.cumsum(sizes) - sizes


def _is_smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last is not."""
    smaller = np.zeros(len(text), dtype=bool)
    change = np.flatnonzero(text[1:] != text[:-1])
    if len(change):
        runs = np.diff(change, prepend=-1)
        smaller[: change[-1] + 1] = np.repeat(text[change] < text[change + 1], runs)
    return smaller


def _ranks(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, bool]:
    """Rank of each pair (how many pairs are smaller), and whether all differ."""
    n = len(high)
    if n < 1 << _INDEX_BITS and int(high.max()) < 1 << _INDEX_BITS and int(low.max()) < 1 << _INDEX_BITS:
        packed = (high << (2 * _INDEX_BITS)) | (low << _INDEX_BITS) | np.arange(n)
        packed.sort()
        order, pair = packed & ((1 << _INDEX_BITS) - 1), packed >> _INDEX_BITS
        new = np.concatenate(([True], pair[1:] != pair[:-1]))
    else:
        order = np.lexsort((low, high))
        a, b = high[order], low[order]
        new = np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
    starts = np.flatnonzero(new)
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.repeat(starts, np.diff(starts, append=n))
    return rank, len(starts) == n


def _digits(text: np.ndarray, at: np.ndarray, left: np.ndarray, width: int) -> np.ndarray:
    """The next ``width`` bytes from ``at`` as one number, where ``left`` bytes
    belong to the substring. What lies beyond counts as 255: a substring that
    ends earlier ends on an S suffix, which sorts after an L suffix."""
    value = np.zeros(len(at), dtype=np.int64)
    for k in range(width):
        byte = text[np.minimum(at + k, len(text) - 1)]
        value = (value << 8) | np.where(k < left, byte, 255)
    return value


def _sort_leftmost(text: np.ndarray, leftmost: np.ndarray, depth: int) -> np.ndarray:
    """The LMS positions in the order of their suffixes, to ``depth`` bytes."""
    n = len(leftmost)
    size = np.diff(leftmost, append=len(text) - 1) + 1
    head = _digits(text, leftmost, size, 4)
    name, distinct = _ranks(head >> 16, head & 0xFFFF)
    done, rest = 4, np.flatnonzero(size > 4)
    while len(rest) and done < depth:
        refined, _ = _ranks(name[rest], _digits(text, leftmost[rest] + done, size[rest] - done, 2))
        # A name is the count of smaller substrings, so ranks within a group
        # of equal names shift it; those that ended before are its largest.
        order = np.argsort(name[rest], kind="stable")
        groups, first = np.unique(name[rest][order], return_index=True)
        lowest = np.minimum.reduceat(refined[order], first)
        within = refined - lowest[np.searchsorted(groups, name[rest])]
        members = np.bincount(name, minlength=n)
        longer = np.bincount(name[rest], minlength=n)
        ended = np.ones(n, dtype=bool)
        ended[rest] = False
        old = name.copy()
        name[rest] += within
        shift = ended & (longer[old] > 0) & (members[old] > longer[old])
        name[shift] += longer[old[shift]]
        done += 2
        rest = rest[size[rest] > done]
    reach = 1  # names now stand for whole substrings; each has two bytes or more
    while reach < depth and not distinct:
        following = np.zeros(n, dtype=np.int64)
        following[: n - reach] = name[reach:] + 1 if reach < n else 0
        name, distinct = _ranks(name, following)
        reach *= 2
    return leftmost[np.argsort(name, kind="stable")]


def _split(values: np.ndarray, keys: np.ndarray, into: list[list[np.ndarray]]) -> None:
    """Append ``values`` to the list of their key, in their order."""
    if not len(values):
        return
    order = np.argsort(keys, kind="stable")
    counts = np.bincount(keys, minlength=256)
    used = np.flatnonzero(counts)
    for key, part in zip(used, np.split(values[order], np.cumsum(counts[used])[:-1]), strict=True):
        into[key].append(part)


def _induce(text: np.ndarray, wanted: np.ndarray, seeds: list[list[np.ndarray]], put: list[list[np.ndarray]], buckets) -> list[np.ndarray]:
    """One scan over the buckets: each suffix read, in order, puts its left
    neighbour, if ``wanted``, next in that one's bucket. ``put`` holds what is
    there from the start; ``seeds`` are read after the suffixes in a bucket."""
    found = [np.empty(0, dtype=np.int64)] * 256
    for bucket in buckets:
        ours: list[np.ndarray] = []
        onward: list[np.ndarray] = []
        wave = np.concatenate(put[bucket]) if put[bucket] else found[bucket]
        while len(wave):
            ours.append(wave)
            left = wave[wave > 0] - 1
            left = left[wanted[left]]
            same = text[left] == bucket
            onward.append(left[~same])
            wave = left[same]
        for seed in seeds[bucket]:
            left = seed[seed > 0] - 1
            onward.append(left[wanted[left]])
        if ours:
            found[bucket] = np.concatenate(ours)
        if onward:
            left = np.concatenate(onward)
            _split(left, text[left], put)
    return found


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (which ends in a separator)
    in the order of their first ``depth`` bytes."""
    smaller = _is_smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    seeds, larger_put, smaller_put = ([[] for _ in range(256)] for _ in range(3))
    if len(leftmost):
        ordered = _sort_leftmost(text, leftmost, depth)
        _split(ordered, text[ordered], seeds)
    larger_put[SEPARATOR].append(np.array([len(text) - 1]))  # nothing follows it: the least suffix
    larger = _induce(text, ~smaller, seeds, larger_put, range(256))
    backward = [[part[::-1]] for part in larger]
    lesser = _induce(text, smaller, backward, smaller_put, range(255, -1, -1))
    return np.concatenate([x for k in range(256) for x in (larger[k], lesser[k][::-1])])


def repeats_previous(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Permuted common prefixes, cut at ``depth`` bytes (eight or more): for
    each position of the text, whether its suffix shares that many bytes with
    the suffix before it in ``order``. Positions in ``order`` must have
    ``depth`` bytes left. The far end is compared first: few get past it."""
    before = np.zeros(len(text), dtype=np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(text), dtype=bool)
    shared[order[1:]] = True
    at = np.flatnonzero(shared)
    shared[:] = False
    padded = np.concatenate((text, np.zeros(8, dtype=np.uint8)))
    words = np.ndarray((len(text),), dtype=np.uint64, buffer=padded, strides=(1,))
    for offset in [depth - 8, *range(0, depth - 8, 8)]:
        at = at[words[at + offset] == words[before[at] + offset]]
    shared[at] = True
    return shared
