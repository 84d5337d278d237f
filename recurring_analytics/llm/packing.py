"""Training sequences of equal length and balanced cost, packed without padding."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurring_analytics.llm.encoding import encoder
from recurring_analytics.llm.storage import releasing_memory, slices
from recurring_analytics.llm.token_store import with_end

_PIECES = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    linear_cost: float = 1.0,
    attention_cost: float = 1 / 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack the ids of whole documents into sequences of at most ``capacity`` ids.

    A piece of n ids costs ``linear_cost * n + attention_cost * n * n``. Each
    group of consecutive documents (a few MB of text) is packed by itself, so
    that no step needs all lengths at once: documents in descending order go to
    the sequence of lowest cost with room for them; one that fits nowhere is
    cut. Sequence capacities add up to the group's ids: as many full ones as
    possible, then powers of two, which need no padding either.

    One row per piece: doc_id, start (the document's ids before it), length,
    ids_crc32 (of the ids as little-endian 32-bit integers), doc_tokens (with
    the end id), sequence_id and offset in the sequence. Null text counts as
    empty and still has its end id. Repeated rows are packed as often as they
    occur, and null ids stay null. ``capacity`` must be a power of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))

    @releasing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text", 2 << 20):
            ids, lengths = with_end(*encoder(tokenizer).encode(batch.column("text")), end_id)
            raw = memoryview(ids.astype("<u4").tobytes())
            begins = np.cumsum(lengths) - lengths
            doc, start, length, where, offset = assign(lengths, capacity, linear_cost, attention_cost)
            at = (begins[doc] + start).tolist()
            crc = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(at, length.tolist())]
            columns = batch.column("id").take(pa.array(doc)), start, length, crc, lengths[doc], where + sequence, offset
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], schema=_PIECES)
            sequence += int(where.max(initial=-1)) + 1

    return texts.mapInArrow(run, ", ".join(f"{f.name} long" for f in _PIECES))


def assign(
    lengths: np.ndarray, capacity: int, linear_cost: float = 1.0, attention_cost: float = 1 / 1024
) -> tuple[np.ndarray, ...]:
    """Pieces that fill sequences exactly: document, start, length, sequence and offset of each.

    Documents longer than a sequence give off full sequences first. The rest
    are placed whole in descending order, and what finds no room is cut to fill
    the gaps.
    """
    total = int(lengths.sum())
    cost = lambda n: linear_cost * n + attention_cost * n * n
    room = [capacity] * (total // capacity) + [1 << b for b in range(capacity.bit_length()) if total % capacity >> b & 1]
    pieces, used = [], 0
    rests = []
    for doc, length in enumerate(lengths.tolist()):
        start = 0
        while length - start >= capacity:
            pieces.append((doc, start, capacity, used, 0))
            used, start = used + 1, start + capacity
        if start < length:
            rests.append((length - start, doc, start))
    fill = [0] * len(room)
    open_sequences = [(0.0, s) for s in range(used, len(room))]
    left_over = []
    for length, doc, start in sorted(rests, key=lambda x: (-x[0], x[1])):
        full = []
        # Sequences too full for this document may still take shorter ones.
        while open_sequences and room[open_sequences[0][1]] - fill[open_sequences[0][1]] < length:
            full.append(heapq.heappop(open_sequences))
        if open_sequences:
            spent, s = open_sequences[0]
            pieces.append((doc, start, length, s, fill[s]))
            fill[s] += length
            heapq.heapreplace(open_sequences, (spent + cost(length), s))
        else:
            left_over.append((doc, start, length))
        for entry in full:
            if fill[entry[1]] < room[entry[1]]:
                heapq.heappush(open_sequences, entry)
    gaps = [s for _, s in sorted(open_sequences, reverse=True) if fill[s] < room[s]]
    for doc, start, length in left_over:
        while length:
            s = gaps[-1]
            n = min(length, room[s] - fill[s])
            pieces.append((doc, start, n, s, fill[s]))
            fill[s], start, length = fill[s] + n, start + n, length - n
            if fill[s] == room[s]:
                gaps.pop()
    return tuple(np.array(pieces, dtype=np.int64).reshape(-1, 5).T)
