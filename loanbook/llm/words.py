"""Word and shingle hashes of whole texts, computed with numpy over Arrow batches.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``. These
bytes never occur inside a longer UTF-8 character, so the texts are split on
their bytes, and A-Z can be lower-cased there too. Hashes have 64 bits and
depend on nothing but the word, so every task and every run agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19  # texts are worked on in pieces of about this size, to bound memory

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Other ASCII than letters and digits; with it, a word is a run of letters and digits.
NO_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = _BYTE.copy()
_LOWER[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_PLACE = _RANDOM.integers(0, 2**63, 1 << 13, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = _RANDOM.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Words:
    """Words of consecutive texts: ``starts`` and ``ends`` in ``data`` (bytes),
    ``hashes``, and ``first[i]:first[i + 1]`` as the words of text ``i``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, prefixes: tuple[int, ...] = (),
                 between: np.ndarray = _SPACE):
        self.data, self.offsets = data, offsets
        inside = ~between[data]
        cut = np.ones(len(data) + 1, bool)  # a word starts after a separator or where a text starts
        cut[1:] = ~np.append(inside, False)[:-1]
        cut[offsets] = True
        self.starts = np.flatnonzero(inside & cut[:-1])
        after = np.ones(len(data), bool)
        if len(data):
            after[:-1] = ~inside[1:]
        after[offsets[(offsets > 0)] - 1] = True
        self.ends = np.flatnonzero(inside & after) + 1
        self.first = np.searchsorted(self.starts, offsets)
        lengths = self.ends - self.starts
        at = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(at, lengths)
        values = _LOWER[data[inside]] * _PLACE[place & 0x1FFF]
        if len(place) and lengths.max() > len(_PLACE):
            values *= mix((place >> 13).astype(np.uint64)) | np.uint64(1)
        def total(v):
            return np.add.reduceat(v, at) if len(at) else np.zeros(0, np.uint64)
        self.hashes = mix(total(values) + lengths.astype(np.uint64))
        #: Hash of the first k bytes of each word that is longer than k, else 0.
        self.prefixes = {k: np.where(lengths > k, mix(total(np.where(place < k, values, 0)) ^ np.uint64(k << 32)), 0).astype(np.uint64)
                         for k in prefixes}

    def shingles(self, size: int) -> list[np.ndarray]:
        """Sorted distinct hashes of each text's runs of ``size`` words. A
        shorter text with words has one: all its words; one without has none."""
        w, out = self.hashes, []
        runs = np.zeros(max(0, len(w) - size + 1), np.uint64)
        for k in range(size):
            runs += w[k:len(w) - size + 1 + k] * _STEP[k]
        runs = mix(runs)
        for a, b in zip(self.first[:-1].tolist(), self.first[1:].tolist()):
            if b - a >= size:
                s = np.sort(runs[a:b - size + 1])
                out.append(s[np.append(True, s[1:] != s[:-1])])
            elif b > a:
                out.append(mix(np.array([(w[a:b] * _STEP[:b - a]).sum() + np.uint64(b - a)], np.uint64)))
            else:
                out.append(np.zeros(0, np.uint64))
        return out


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and where each text starts; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), at


def pieces(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``lo`` to ``hi`` of a string column at a time with their bytes and
    offsets: whole texts, about CHUNK_BYTES together."""
    data, at = text_bytes(texts)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + CHUNK_BYTES, side="right")) - 1)
        yield lo, hi, data[at[lo]:at[hi]], at[lo:hi + 1] - at[lo]
        lo = hi
