"""Exact tokenizer ids for whole batches of text, encoding every distinct piece of text once.

A text is cut where no token can reach across: before a single space, around a
single line break and before common punctuation that follows a letter. The
tokenizer then encodes each distinct piece once and the ids are put together
by vectorised lookups, which gives the same ids as encoding whole texts at a
fraction of the time. This holds for byte-pair tokenizers whose split pattern
never joins a word with what stands before a space, as those of the GPT-2 and
CLIP families; ``PieceEncoder`` documents the assumptions.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from recurring_analytics.llm.hashing import run_hashes, text_bytes

#: Distinct pieces remembered in a Python worker before it starts anew.
REMEMBERED = 1_500_000

_LETTER, _SPACE, _BREAK, _STOP, _SOLID, _REST = range(6)


def _classes() -> np.ndarray:
    out = np.full(256, _SOLID, dtype=np.uint8)
    out[65:91] = out[97:123] = _LETTER
    out[0x80:0xC3] = out[0xE0:] = _REST  # 0xC3 to 0xDF begin two-byte characters, none of them white space
    out[0x20] = _SPACE
    out[0x0A] = _BREAK
    out[[0x09, 0x0B, 0x0C, 0x0D, *range(0x1C, 0x20)]] = _REST
    out[[ord(c) for c in ",.;:!?"]] = _STOP
    return out


_CLASS = _classes()


class PieceEncoder:
    """Ids of texts under one tokenizer file, equal to encoding each text as a whole.

    It needs a tokenizer whose pre-tokenizer takes at most one leading space
    into a word and splits letters from punctuation, and whose normalizer does
    not look beyond white space.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.place = np.zeros((0, 2), dtype=np.int64)
        self.pool = np.zeros(0, dtype=np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids on end, and the n + 1 offsets of the texts in them."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
        starts = _piece_starts(data, offsets)
        distinct, first, which = np.unique(run_hashes(data, starts), return_index=True, return_inverse=True)
        ends = np.append(starts[1:], len(data))
        place = self._places(distinct, data, starts[first], ends[first])[which]
        until = np.cumsum(place[:, 1])
        ids = self.pool[np.repeat(place[:, 0] - until + place[:, 1], place[:, 1]) + np.arange(until[-1])]
        return ids, np.concatenate([[0], until])[np.searchsorted(starts, offsets)]

    def _places(self, distinct: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Start and length in the pool of each distinct piece's ids; encodes those not met before."""
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        found = at < len(self.known)
        found[found] = self.known[at[found]] == distinct[found]
        new = np.flatnonzero(~found)
        if len(new):
            raw = data.tobytes()
            pieces = [raw[a:b].decode("utf-8") for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            encoded = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
            begins = len(self.pool) + np.cumsum(lengths) - lengths
            self.pool = np.concatenate([self.pool, np.fromiter((i for x in encoded for i in x), np.uint32, lengths.sum())])
            self.known = np.insert(self.known, at[new], distinct[new])
            self.place = np.insert(self.place, at[new], np.stack([begins, lengths], axis=1), axis=0)
            at = np.searchsorted(self.known, distinct)
        return self.place[at]


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin: at every text and wherever no token can reach across."""
    kind = _CLASS[data]
    # A continuation byte after such a first byte; Latin-1 has letters there but for two signs.
    kind[1:][(data[:-1] >= 0xC3) & (data[:-1] < 0xE0)] = _SOLID
    kind[1:][(data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)] = _LETTER
    solid = (kind != _SPACE) & (kind != _BREAK) & (kind != _REST)
    cut = np.zeros(len(data), dtype=bool)
    white = (kind == _SPACE) | (kind == _BREAK)
    # A lone space or line break between two characters that are surely not white space.
    lone = white[1:-1] & solid[:-2] & solid[2:]
    cut[1:-1] |= lone
    cut[2:] |= lone & (kind[1:-1] == _BREAK)
    cut[1:] |= (kind[1:] == _STOP) & (kind[:-1] == _LETTER)
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    # The neighbours of a text's first and last byte belong to other texts.
    edges = np.concatenate([begins + 1, offsets[1:][offsets[1:] > offsets[:-1]] - 1])
    edges = edges[edges < len(data)]
    cut[edges] &= ~white[edges] & ~white[edges - 1] | np.isin(edges, begins)
    cut[begins] = True
    return np.flatnonzero(cut)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file, loaded once in each Python worker."""
    return PieceEncoder(path)
