"""Near duplicates by SimHash fingerprints, found with an error-correcting code.

A fingerprint of 64 bits is cut into segments of 23, 23 and 18 bits. The binary
Golay code has 4096 codewords of 23 bits, and every word lies within 3 bits of
exactly one, its nearest. A segment is decoded to the codewords within 4 bits of
it: one for a segment near a codeword, six for one far from all. Two segments that
differ in one or two bits have such a codeword in common, because the word half
way between them lies within 3 bits of one. If they differ in one bit, it can be
the nearest one of either.

Fingerprints that differ in 4 bits or fewer agree in one of these keys:

* one whole segment and a codeword of another, if a segment is equal: the other
  two cannot both differ in more than 2 bits;
* otherwise every segment differs, two of them in one bit each and the third in
  2 at most. The key holds a codeword of each of the two, the nearest one for
  either, and a third of the third segment's bits that is equal.

Sharing a key only makes a pair worth comparing; a link needs the bits counted.
Every fingerprint is first compared with one other for each of its keys, so that
a large group of near copies becomes one component, or nearly so. That settles
the keys that only two fingerprints share. For the rest, only fingerprints of
different components are then compared in pairs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurring_analytics.llm.components import connected_components
from recurring_analytics.llm.storage import partitions, slices, stored

#: Fingerprints link when they differ in this many bits or fewer; the keys are made for it.
MOST_ERRORS = 4

_SEED = 42
_LENGTH, _CHECK_BITS, _GENERATOR = 23, 11, 0b101011100011
#: Lowest bit and length of each segment.
_SEGMENTS = (0, 23), (23, 23), (46, 18)
#: Hashes whose bits are counted at a time.
_COUNTED = 1 << 16


def fingerprint(text: str | None, words: int = 4) -> int:
    """SimHash of a text: a bit is set if it is in more than half of its shingles' XXH64 hashes.

    Shingles are runs of ``words`` white-space separated words, repeats
    included, with A-Z lower-cased; a shorter text is one shingle. A text without words gives 0.
    """
    found = (text or "").encode("utf-8").lower().split()
    if not found:
        return 0
    line = memoryview(b" ".join(found))
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    last = ends[min(words, len(found)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    counts, hashed = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(last), _COUNTED):
        spans = zip(first[at : at + _COUNTED], last[at : at + _COUNTED])
        hashes = np.array([hashed(line[a:b], _SEED) for a, b in spans], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(last), bitorder="little").view("<u8")[0])


def fingerprint_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 4) -> DataFrame:
    """Group documents linked by fingerprints that differ in 4 bits or fewer.

    Returns one row per input row: the id, its ``fingerprint`` as a signed
    64-bit number and ``component_id``, the smallest id reachable by links.
    Null and wordless texts have fingerprint 0 and are linked like any other.
    Repeated rows stay repeated; rows with a null id take part, but never name
    a group unless no other row does. Further columns are ignored.
    """

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = np.array([fingerprint(t, words) for t in batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.record_batch({"id": batch.column("id"), "fingerprint": pa.array(prints.view(np.int64))})

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    members = stored(texts.mapInArrow(fingerprints, "id long, fingerprint long"), "fingerprints")
    least = stored(members.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    groups = linked_fingerprints(least.select("fingerprint")).withColumnRenamed("node", "fingerprint")
    named = least.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = named.join(smallest, "component").select("fingerprint", "component_id")
    return members.join(labels, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def linked_fingerprints(distinct: DataFrame) -> DataFrame:
    """Components of distinct fingerprints: ``node`` and ``component``, without the components' smallest nodes."""
    keyed = distinct.repartition(partitions(distinct.sparkSession), "fingerprint").mapInArrow(_with_keys, "key long, fingerprint long")
    ends = F.min("fingerprint").alias("first"), F.max("fingerprint").alias("last"), F.count(F.lit(1)).alias("n")
    shared = stored(keyed.groupBy("key").agg(*ends).where("first < last"), "shared-keys")
    # The first and last fingerprint are all there is to compare for a key of two. Only larger groups need their members.
    # Spark takes the keys for as few as the fingerprints; without the hint it may broadcast them all.
    members = stored(keyed.join(shared.where("n > 2").select("key", "first").hint("merge"), "key"), "key-members")
    near = shared.select("first", "last").unionByName(members.select("first", F.col("fingerprint").alias("last"))).toDF("a", "b")
    known = connected_components(near.where(f"a <> b and {_LINKED}").distinct())
    labels = known.withColumnRenamed("node", "fingerprint")
    rows = members.join(labels, "fingerprint", "left").select("key", "fingerprint", F.coalesce("component", "fingerprint").alias("label"))
    # A key's most frequent component is compared with the others there, but not with itself.
    counts = rows.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n"))
    mixed = counts.groupBy("key").agg(F.max(F.struct("n", "label"))["label"].alias("main"), F.count(F.lit(1)).alias("labels")).where("labels > 1")
    others = stored(rows.join(mixed, "key").where("label <> main").select("key", "fingerprint", "label"), "other-members")
    pairs = others.select("key", F.col("fingerprint").alias("a"), F.col("label").alias("from")).join(
        rows.select("key", F.col("fingerprint").alias("b"), F.col("label").alias("to")), "key"
    )
    between = pairs.where(f"from <> to and {_LINKED}").select(F.col("from").alias("a"), F.col("to").alias("b")).distinct()
    return connected_components(known.toDF("a", "b").unionByName(between))


_LINKED = f"bit_count(a ^ b) <= {MOST_ERRORS}"


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word in the division by the code's generator; codewords leave none."""
    words = words.copy()
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        words ^= np.where(words >> bit & 1, _GENERATOR << (bit - _CHECK_BITS), 0)
    return words


@functools.lru_cache(maxsize=1)
def _errors() -> tuple[np.ndarray, np.ndarray]:
    """For every remainder the patterns of up to 4 errors that leave it, the smallest first, and their number."""
    patterns = np.array([sum(1 << bit for bit in bits) for n in range(5) for bits in combinations(range(_LENGTH), n)])
    remainder = _remainders(patterns)
    order = np.argsort(remainder, kind="stable")
    count = np.bincount(remainder, minlength=1 << _CHECK_BITS)
    table = np.zeros((1 << _CHECK_BITS, count.max()), dtype=np.int64)
    place = np.arange(len(order)) - np.repeat(np.cumsum(count) - count, count)
    table[remainder[order], place] = patterns[order]
    return table, count


def _codewords(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the codewords within 4 bits of each segment, the nearest first, and which of the columns are in use."""
    table, count = _errors()
    remainder = _remainders(segments)
    return (segments[:, None] ^ table[remainder]) >> _CHECK_BITS, np.arange(table.shape[1]) < count[remainder][:, None]


def keys_of(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of unsigned fingerprints: the place of each key's fingerprint in the array, and the keys."""
    cut = lambda start, length: (fingerprints >> np.uint64(start)).astype(np.int64) & ((1 << length) - 1)
    whole = [cut(*segment) for segment in _SEGMENTS]
    decoded = [_codewords(segment) for segment in whole]
    owners, keys = [], []

    def add(used: np.ndarray, parts: np.ndarray) -> None:
        # Each call makes keys of a kind of its own.
        owners.append(np.nonzero(used)[0])
        keys.append((len(keys) << 35 | parts)[used])

    for one, other in permutations(range(3), 2):
        numbers, used = decoded[other]
        add(used, whole[one][:, None] << 12 | numbers)
    for one, other in combinations(range(3), 2):
        (a, in_a), (b, in_b) = decoded[one], decoded[other]
        used = in_a[:, :, None] & in_b[:, None, :]
        used[:, 1:, 1:] = False
        start, length = _SEGMENTS[3 - one - other]
        step = -(-length // 3)
        for at in range(0, length, step):
            rest = cut(start + at, min(step, length - at))
            add(used, rest[:, None, None] << 24 | a[:, :, None] << 12 | b[:, None, :])
    return np.concatenate(owners), np.concatenate(keys)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owners, keys = keys_of(batch.column("fingerprint").to_numpy().view(np.uint64))
        rows = batch.take(pa.array(owners))
        yield pa.record_batch([pa.array(keys), *rows.columns], ["key", *rows.schema.names])
