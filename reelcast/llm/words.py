"""Words and lines of many texts at once, as NumPy arrays over their joined bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in groups of about this many bytes, which bounds the arrays; a longer text is a group of its own.
GROUP_BYTES = 4 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xC2B2AE3D27D4EB4F)


def groups(texts: pa.Array, most: int = GROUP_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8 in groups of bounded size, each with the position of its first text. Null is empty."""
    first, held, size = 0, [], 0
    for k, text in enumerate(texts.cast(pa.binary())):
        text = text.as_py() or b""
        if held and size + len(text) > most:
            yield first, held
            first, held, size = k, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    h = (h ^ (h >> np.uint64(32))) * _ODD
    h = (h ^ (h >> np.uint64(29))) * _ODD2
    return h ^ (h >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes, read eight at a time; eight bytes must follow the last stretch."""
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    left = ends - starts
    h = left.astype(np.uint64)
    live, at = np.arange(len(h)), starts
    while len(live):
        bits = (8 * np.minimum(left, 8)).astype(np.uint64)
        chunk = eight[at] & (~np.uint64(0) >> (np.uint64(64) - bits))
        h[live] = mix(h[live] ^ chunk)
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return h


class Words:
    """The words of a group of texts: where each starts and ends, and each text's first word (``bounds``)."""

    def __init__(self, texts: list[bytes]):
        joined = b"\n".join([*texts, b"\0" * 8])
        self.data = np.frombuffer(joined, np.uint8)
        self.size = len(joined) - 8
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.text_starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
        blank = _BLANK[self.data[:self.size]]
        turns = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        if self.size and not blank[0]:
            turns = np.concatenate(([0], turns))
        self.starts, self.ends = turns[::2], turns[1::2]
        self.bounds = np.searchsorted(self.starts, np.append(self.text_starts, self.size))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return hash_spans(self.data, self.starts, self.ends)


def shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """The set of hashed runs of ``size`` words of one text, sorted. A shorter text is one run; no words, no run."""
    n = len(word_hashes)
    if not n:
        return word_hashes
    width = min(size, n)
    h = np.full(n - width + 1, width, np.uint64)
    for k in range(width):
        h = mix(h + word_hashes[k:n - width + 1 + k])
    return np.unique(h)
