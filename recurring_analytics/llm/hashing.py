"""Vectorised 64-bit hashes of words and word n-grams over Arrow text columns.

Everything works on the UTF-8 bytes of a whole Arrow batch at once: a byte
table says which bytes separate words and which value each other byte counts
for, so a batch costs a few numpy passes instead of a Python loop per word.
Separators must be single ASCII bytes, which never occur inside a multi-byte
character.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)

#: Bytes hashed at once.
_BLOCK = 1 << 20

SPACE_SEPARATORS = bytes([0x20, *range(0x09, 0x0E)])
LINE_SEPARATORS = b"\n"


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@functools.lru_cache(maxsize=8)
def _byte_values(separators: bytes, fold_case: bool) -> np.ndarray:
    """Value of each byte; separators count for zero, A-Z for a-z where cases fold."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if fold_case:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


@functools.lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    inverse = np.uint64(pow(int(_STEP), -1, 2**64))
    out = []
    for base in (_STEP, inverse):
        powers = np.full(size, base, dtype=np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts on end and the n + 1 offsets of the texts in them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def word_hashes(texts: pa.Array, separators: bytes = SPACE_SEPARATORS, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, in order, and the n + 1 offsets of the texts in that list.

    A word is a run of bytes that are not separators. Equal words have equal
    hashes wherever they stand.
    """
    _, hashes, bounds = words_in(*text_bytes(texts), separators, fold_case)
    return hashes, bounds


def words_in(
    data: np.ndarray, offsets: np.ndarray, separators: bytes, fold_case: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and hash of every word, and the offsets of the texts in these lists."""
    values = _byte_values(separators, fold_case)[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    hashes = _summed(values, starts) if len(starts) else np.zeros(0, dtype=np.uint64)
    return starts, hashes, np.searchsorted(starts, offsets)


def run_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each run of bytes; a run ends where the next one starts."""
    return _summed(_byte_values(b"", False)[data], starts)


def _summed(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Polynomial hash of each run of byte values, wherever it stands."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    ends = np.append(starts[1:], len(values))
    first = 0
    # In blocks, so that a worker keeps tables of powers for one block only.
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + _BLOCK, side="right")))
        size = int(ends[last - 1] - begin)
        powers, inverse = _powers(max(_BLOCK, 1 << (size - 1).bit_length()))
        block, at = values[begin : begin + size], starts[first:last] - begin
        block *= powers[:size]
        hashes[first:last] = np.add.reduceat(block, at) * inverse[at]
        first = last
    return mix(hashes)


def ngram_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of n words within a text, and the offsets of the texts in that list.

    A text with fewer words, but not none, has its whole sequence as its only run.
    """
    counts = np.diff(bounds)
    runs = np.where(counts == 0, 0, np.maximum(counts - n + 1, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)]).astype(np.int64)
    if not out_bounds[-1]:
        return np.zeros(0, dtype=np.uint64), out_bounds
    padded = np.concatenate([words, np.zeros(n, dtype=np.uint64)])
    rolled = np.zeros(len(words), dtype=np.uint64)
    for k in range(n):
        rolled *= _ODD
        rolled += padded[k : k + len(words)]
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], runs)
    hashes = rolled[at]
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        sequence = words[bounds[i] : bounds[i + 1]]
        hashes[out_bounds[i]] = np.sum(sequence * _powers(1 << 20)[0][: len(sequence)]) + np.uint64(counts[i])
    return mix(hashes), out_bounds
