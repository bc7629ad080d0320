"""Words of many texts at once, as byte spans and 64-bit hashes in NumPy arrays.

Texts are handled as UTF-8 bytes.  White space and the letters A-Z are ASCII,
so splitting and lower-casing bytes equals doing it on characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import xxhash

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Everything but digits, ASCII letters and non-ASCII bytes.
PUNCTUATION = np.array([not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128) for b in range(256)])

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xD6E8FEB86659FD93)
_S32 = np.uint64(32)
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_LONG_WORD = 64


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (one-to-one)."""
    h = (h ^ (h >> _S32)) * _MIX2
    h = (h ^ (h >> _S32)) * _MIX2
    return h ^ (h >> _S32)


def blocks(texts: Iterable[str | None], size: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as bytes, about ``size`` bytes at a time, with the index of the first; null is empty."""
    first, held, total = 0, [], 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        held.append(raw)
        total += len(raw)
        if total >= size:
            yield first, held
            first, held, total = i + 1, [], 0
    if held:
        yield first, held


class WordBlock:
    """The words of a block of texts.

    ``start`` and ``length`` are byte spans in ``data``, ``doc`` the index of
    each word's text, ``first`` the index of each text's first word (one more
    entry closes the last text).
    """

    def __init__(self, raw: Sequence[bytes], lower: bool = False, gaps: np.ndarray = SPACE):
        self.raw = raw
        joined = np.frombuffer(b"\n" + b"\n".join(raw) + b"\n" + bytes(8), dtype=np.uint8)
        self.data = LOWER[joined] if lower else joined
        lengths = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        self.text_start = 1 + np.concatenate(([0], np.cumsum(lengths + 1)))
        gap = gaps[self.data[:-8]]
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        self.start, end = edges[0::2], edges[1::2]
        self.length = end - self.start
        self.first = np.searchsorted(self.start, self.text_start)
        self.doc = np.repeat(np.arange(len(raw)), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, from all its bytes."""
        at = np.ndarray((len(self.data) - 7,), dtype="<u8", buffer=self.data.tobytes(), strides=(1,))
        h = self.length.astype(np.uint64) * _MIX
        short = self.length <= _LONG_WORD
        live = np.flatnonzero(short)
        offset = 0
        while len(live):
            left = np.minimum(self.length[live] - offset, 8)
            h[live] = mix(h[live] ^ (at[self.start[live] + offset] & _LOW_BYTES[left]))
            offset += 8
            live = live[self.length[live] > offset]
        for i in np.flatnonzero(~short):
            h[i] = xxhash.xxh64_intdigest(self.data[self.start[i]:self.start[i] + self.length[i]].tobytes())
        return h


def windows(h: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, and the index of each run's first word."""
    if len(h) < n:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    count = len(h) - n + 1
    out = h[:count]
    for k in range(1, n):
        out = mix(out * _MIX + h[k:k + count])
    inside = np.flatnonzero(doc[:count] == doc[n - 1:])
    return out[inside], inside
