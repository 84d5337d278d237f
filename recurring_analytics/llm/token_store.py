"""A store of token ids with random access to any token.

Ids are kept as directly addressable codes: the lowest byte of every id lies in
level 0; a bitmap says which ids go on, and the next byte of those lies in
level 1, and so on. A directory holds the number of set bits before every 512th
bit, so the place of a token's next byte is one lookup and a count of at most
512 bits, and any token can be read without decoding its neighbours.

A store is a folder of Parquet rows, one per segment of consecutive documents,
ordered by ``part`` and ``segment``. Any file system that Spark reaches holds it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurring_analytics.llm.encoding import encoder
from recurring_analytics.llm.storage import partitions, slices

#: Bits of a continuation bitmap per entry of its rank directory.
RANK_BITS = 512

SEGMENT_SCHEMA = (
    "part int, segment int, tokens long, doc_ids array<long>, lengths array<long>,"
    " levels array<binary>, continues array<binary>, ranks array<binary>"
)


def pack_codes(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Byte levels, continuation bitmaps and rank directories of unsigned 32-bit ids."""
    levels, continues, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while True:
        levels.append(rest.astype(np.uint8).tobytes())
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        padded = np.pad(bits, (0, -len(bits) % (RANK_BITS // 8)))
        per_entry = np.bitwise_count(padded).reshape(-1, RANK_BITS // 8).sum(axis=1, dtype=np.int64)
        continues.append(bits.tobytes())
        ranks.append((np.cumsum(per_entry) - per_entry).astype(np.int64).tobytes())
        if not more.any():
            return levels, continues, ranks
        rest = rest[more] >> np.uint32(8)


def unpack_codes(levels: list[bytes], continues: list[bytes]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, dtype=np.uint32)
    for level, bits in zip(reversed(levels), reversed(continues)):
        values = np.frombuffer(level, np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(values), bitorder="little").astype(bool)
        values[more] |= ids << np.uint32(8)
        ids = values
    return ids


def token_at(levels: list[bytes], continues: list[bytes], ranks: list[bytes], index: int) -> int:
    """One id, read by its place alone."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level[index] << (8 * depth)
        if not continues[depth][index // 8] >> index % 8 & 1:
            break
        entry = index // RANK_BITS
        before = np.frombuffer(continues[depth][entry * RANK_BITS // 8 : index // 8 + 1], np.uint8).copy()
        before[-1] &= (1 << index % 8) - 1
        index = int(np.frombuffer(ranks[depth], np.int64)[entry]) + int(np.bitwise_count(before).sum())
    return value


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode whole texts, append ``end_id`` to each and store them in ascending order of the id column.

    Null text counts as empty and holds the end id only; rows with a null id
    come first; repeated rows are stored as often as they occur. Rows of one id
    are ordered by their text's hash. An empty table gives an empty store.
    ``tokenizer`` is a tokenizers file that every executor can read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    # Ranges of the id alone, so that finding them does not read the texts.
    ordered = texts.repartitionByRange(partitions(docs.sparkSession), "id").withColumn("tie", F.xxhash64("text"))
    ordered = ordered.sortWithinPartitions("id", "tie")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, "text", 2 << 20)):
            ids, lengths = with_end(*encoder(tokenizer).encode(batch.column("text")), end_id)
            levels, continues, ranks = pack_codes(ids)
            row = {
                "part": part, "segment": number, "tokens": len(ids), "doc_ids": batch.column("id").to_pylist(),
                "lengths": lengths, "levels": levels, "continues": continues, "ranks": ranks,
            }
            yield pa.RecordBatch.from_pylist([row], schema=_SEGMENT)

    ordered.select("id", "text").mapInArrow(run, SEGMENT_SCHEMA).write.parquet(path)


_SEGMENT = pa.schema(
    [("part", pa.int32()), ("segment", pa.int32()), ("tokens", pa.int64())]
    + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "lengths")]
    + [(name, pa.list_(pa.binary())) for name in ("levels", "continues", "ranks")]
)


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts with an end id after each, and each text's number of ids."""
    return np.insert(ids, bounds[1:], end_id).astype(np.uint32), np.diff(bounds) + 1


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: its id, ``start`` (ids of all documents before it), and ``tokens``, its ids."""
    return _documents(spark, path, "tokens array<long>")


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_tokens``, with ``n_tokens`` and the crc32 of the little-endian 32-bit ids in place of the ids."""
    return _documents(spark, path, "n_tokens long, ids_crc32 long")


def _documents(spark: SparkSession, path: str, columns: str) -> DataFrame:
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    whole = columns.startswith("tokens")
    # One total per part, as many as the writer had partitions, orders the parts.
    totals = segments.groupBy("part").agg(F.sum("tokens").alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    within = Window.partitionBy("part").orderBy("segment")
    starts = (
        segments.select("part", "segment", "tokens")
        .withColumn("within", F.sum("tokens").over(within) - F.col("tokens"))
        .join(before, "part")
        .select("part", "segment", (F.col("within") + F.col("before")).alias("first"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row].as_py()
                ids, lengths = unpack_codes(get("levels"), get("continues")), np.array(get("lengths"), dtype=np.int64)
                ends = np.cumsum(lengths)
                out = {
                    "part": pa.array([get("part")] * len(ends), pa.int32()),
                    "segment": pa.array([get("segment")] * len(ends), pa.int32()),
                    "doc_id": pa.array(get("doc_ids"), pa.int64()),
                    "offset": pa.array(ends - lengths),
                }
                if whole:
                    out["tokens"] = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int64()))
                else:
                    raw = memoryview(ids.astype("<u4").tobytes())
                    out["n_tokens"] = pa.array(lengths)
                    out["ids_crc32"] = pa.array([zlib.crc32(raw[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), lengths.tolist())], pa.int64())
                yield pa.record_batch(out)

    docs = segments.mapInArrow(run, f"part int, segment int, doc_id long, offset long, {columns}")
    names = ["tokens"] if whole else ["n_tokens", "ids_crc32"]
    return docs.join(starts, ["part", "segment"]).select("doc_id", (F.col("first") + F.col("offset")).alias("start"), *names)
