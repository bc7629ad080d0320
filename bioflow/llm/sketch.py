"""HyperMinHash sketches of word shingles.

A text's set holds the 64-bit hashes of its distinct shingles.  The sketch cuts
the hash range into ``BUCKETS`` equal buckets and keeps of each bucket's
smallest hash how many zeros lead its remainder and the mantissa bits that
follow, one byte in all.  Two sketches agree in a bucket as often as the sets'
Jaccard similarity, apart from chance collisions of the compressed values.
"""

from __future__ import annotations

import numpy as np

from bioflow.llm.words import WordBlock, mix, windows

BUCKETS = 256
ZERO_BITS, MANTISSA_BITS = 3, 5
_BUCKET_BITS = 8
_EDGES = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - _BUCKET_BITS)
_rng = np.random.default_rng(20240607)
#: The order in which an empty bucket looks for one to borrow from.
_PROBES = np.array([_rng.permutation(BUCKETS) for _ in range(BUCKETS)])


def shingle_sets(raw: list[bytes], n: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``n``-word shingles over lower-cased words.

    A text with fewer than ``n`` words has one shingle, its whole sequence; a
    text without words has an empty set.
    """
    block = WordBlock(raw, lower=True)
    words = block.hashes()
    runs, at = windows(words, block.doc, n)
    bounds = np.searchsorted(at, block.first)
    counts = np.diff(block.first)
    sets = []
    for i, count in enumerate(counts):
        if count >= n:
            sets.append(np.unique(runs[bounds[i]:bounds[i + 1]]))
        elif count:
            h = words[block.first[i]:block.first[i + 1]]
            whole = np.uint64(count)
            for k in range(count):
                whole = mix(np.array([whole], dtype=np.uint64) + h[k:k + 1])[0]
            sets.append(np.array([whole], dtype=np.uint64))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return sets


def _compress(rest: np.ndarray) -> np.ndarray:
    """Leading zeros (at most 7) and the next mantissa bits of 56-bit values, in one byte."""
    value = (rest >> np.uint64(16)).astype(np.float64) + 0.5  # 40 bits are exact in a double
    fraction, exponent = np.frexp(value)
    zeros = np.minimum(40 - exponent, (1 << ZERO_BITS) - 1)
    # Below the last zero count, the mantissa is taken on a fixed scale.
    scaled = np.where(zeros == (1 << ZERO_BITS) - 1, value / 2.0 ** (40 - zeros), 2 * fraction - 1)
    return (zeros << MANTISSA_BITS | (scaled * (1 << MANTISSA_BITS)).astype(np.int64)).astype(np.uint8)


def registers(shingles: np.ndarray) -> bytes:
    """The sketch of a sorted non-empty set."""
    spread = np.sort(mix(shingles))
    at = np.searchsorted(spread, _EDGES)
    filled = at < np.append(at[1:], len(spread))
    out = np.zeros(BUCKETS, dtype=np.uint8)
    out[filled] = _compress(spread[at[filled]] & np.uint64((1 << (64 - _BUCKET_BITS)) - 1))
    empty = np.flatnonzero(~filled)
    for width in (16, BUCKETS):
        if not len(empty):
            break
        seen = filled[_PROBES[empty, :width]]
        found = seen.any(axis=1)
        source = _PROBES[empty, seen.argmax(axis=1)]
        out[empty[found]] = out[source[found]]
        empty = empty[~found]
    return out.tobytes()


def _cell_chances() -> np.ndarray:
    """For set sizes 2**0 .. 2**40, how likely a bucket's compressed value is each of the 256 values."""
    top = (1 << ZERO_BITS) - 1
    low, width = np.empty(256), np.empty(256)
    for value in range(256):
        zeros, mantissa = value >> MANTISSA_BITS, value & ((1 << MANTISSA_BITS) - 1)
        scale = 2.0 ** -zeros if zeros == top else 2.0 ** -(zeros + 1)
        base = 0.0 if zeros == top else scale
        width[value] = scale / (1 << MANTISSA_BITS)
        low[value] = base + mantissa * width[value]
    per_bucket = np.maximum(2.0 ** np.arange(41) / BUCKETS, 1.0)[:, None]
    return (1 - low) ** per_bucket - np.maximum(1 - low - width, 0) ** per_bucket


_CHANCES = _cell_chances()
#: By the binary logarithms of two set sizes, how often different hashes compress alike.
COLLISIONS = _CHANCES @ _CHANCES.T


def standard_error(size_a: int, size_b: np.ndarray, at: float) -> np.ndarray:
    """How far estimates stray where the true similarity is ``at``: more for very large sets, whose registers fill up."""
    chance = COLLISIONS[int(np.log2(size_a)), np.log2(size_b).astype(int)]
    alike = at + (1 - at) * chance
    return np.sqrt(alike * (1 - alike) / BUCKETS) / np.maximum(1 - chance, 1e-9)


def similarity(a: np.ndarray, b: np.ndarray, size_a: int, size_b: np.ndarray) -> np.ndarray:
    """Jaccard estimates of a set and others from their registers, corrected for chance collisions."""
    alike = np.count_nonzero(a == b, axis=1) / BUCKETS
    chance = COLLISIONS[int(np.log2(size_a)), np.log2(size_b).astype(int)]
    return (alike - chance) / (1 - chance)
