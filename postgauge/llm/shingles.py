"""Hashed word shingles of whole texts, computed for many texts at a time with NumPy.

A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage
return, with ``A-Z`` taken as ``a-z``. Words and shingles are 64-bit hashes: two different
shingles of one corpus of n shingles collide with a probability of about n^2 / 2^65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Texts are hashed in stretches of about this many bytes, which bounds the working arrays.
STRETCH = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit numbers; every seed gives another order of the same values."""
    x = x ^ np.uint64((seed * 0x9E3779B97F4A7C15) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(256, dtype=np.uint64), 7)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)


_UP = _powers(_BASE, STRETCH + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), STRETCH + 1)


def word_hashes(data: np.ndarray, blanks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the words in ``data`` (UTF-8 bytes, of any length); ``blanks`` tells
    for each of the 256 bytes whether it ends a word."""
    space = blanks[data]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = int(np.searchsorted(ends, starts[first] + STRETCH, "right"))
        if last == first:  # one word longer than a stretch
            total, at = np.uint64(0), int(starts[first])
            for k, a in enumerate(range(at, int(ends[first]), STRETCH)):
                part = _VALUES[data[a : min(a + STRETCH, int(ends[first]))]]
                total = mix(np.array([total + (part * _UP[: len(part)]).sum(dtype=np.uint64)]), k + 1)[0]
            hashes[first] = total
            first += 1
            continue
        at = starts[first]
        sums = np.zeros(int(ends[last - 1] - at) + 1, np.uint64)
        part = _VALUES[data[at : ends[last - 1]]]
        np.cumsum(part * _UP[: len(part)], out=sums[1:])
        a, b = starts[first:last] - at, ends[first:last] - at
        hashes[first:last] = (sums[b] - sums[a]) * _DOWN[a]
        first = last
    return starts, mix(hashes)


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """Per text its sorted distinct shingles of ``width`` words. A text with fewer words has one
    shingle, the whole sequence; a text without words, or null, has none."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        if group and size + len(raw) > STRETCH:
            yield from _sets(group, width)
            group, size = [], 0
        group.append(raw)
        size += len(raw) + 1
    if group:
        yield from _sets(group, width)


def _sets(group: list[bytes], width: int) -> Iterator[np.ndarray]:
    starts, words = word_hashes(np.frombuffer(b"\n".join(group) + b"\n", np.uint8))
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(x) + 1 for x in group]))
    rolled = words[: max(0, len(words) - width + 1)]
    for k in range(1, width):
        rolled = rolled * _STEP + words[k : k + len(rolled)]
    rolled = mix(rolled, width)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            yield np.unique(rolled[a : b - width + 1])
        elif b > a:
            whole = words[a : a + 1]
            for w in words[a + 1 : b]:
                whole = whole * _STEP + w
            yield mix(whole, int(b - a))
        else:
            yield np.empty(0, np.uint64)
