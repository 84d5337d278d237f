"""Exact near-duplicate groups: documents whose word-shingle sets have a high Jaccard similarity.

The join compares only documents that can be similar enough:

1. Every shingle's frequency over all distinct sets is counted. A shingle that
   stands in one set only cannot be shared, so it is left out from then on.
2. A document can only reach the threshold with a partner that shares one of
   its rarest shingles (as many as may be missing from the partner, plus one).
   Documents with the same such shingle form a tile, banded by set size.
   It leaves out those that have too few shingles from there on, in the order
   by rarity, for the overlap that even its smallest document asks for.
3. Within a tile every document is first compared with one pivot, the document
   with the fewest shingles of its own, and with another if need be. What that
   links needs no further comparison. Documents of a tile that are still apart
   are compared pair by pair, where sizes and remaining shingles allow a link.
4. A comparison first bounds the overlap from above with hashed bitmaps whose
   width follows the set size, and then intersects the sorted arrays.

So a group of thousands of near copies costs about one comparison each, and no
link between different groups is lost. Shingles are hashes of 48 bits or more,
growing with the data: only a collision of hashes could change a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurring_analytics.llm.components import connected_components
from recurring_analytics.llm.hashing import mix, ngram_hashes, word_hashes
from recurring_analytics.llm.storage import releasing_memory, slices, stored

#: Further pivots tried for tiles that the first one leaves apart, before comparing pair by pair.
#: Each costs a pass over the links.
PIVOT_ROUNDS = 1

#: Shingles, repeats included, that one group of a shuffle holds on average.
BUCKET_SHINGLES = 1 << 20

_LOW = np.uint64((1 << 48) - 1)


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 75, words: int = 5
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` hundredths or more.

    A document's set holds its distinct runs of ``words`` white-space separated
    words with A-Z lower-cased; with fewer words, the whole sequence. Returns
    one row per input row: the id, ``n_shingles`` (set size) and
    ``component_id``, the smallest id reachable by links. Null or wordless text
    has an empty set and is linked with nothing. Repeated rows stay repeated
    and share a group; rows with a null id take part, but never name a group
    unless no other row does. Further columns are ignored.
    """
    if not 0 < percent <= 100 or words < 1:
        raise ValueError("percent must lie in 1..100 and words must be positive")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    members = stored(texts.mapInArrow(_sets(words), "id long, size long, key long"), "members")
    shingles = members.agg(F.sum("size")).first()[0] or 0
    groups = _linked_sets(texts.select("text"), percent, words, buckets=min(shingles // BUCKET_SHINGLES + 1, 1 << 24))
    named = members.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key")
    )
    least = named.where("key is not null").groupBy("component").agg(F.min("id").alias("least"))
    out = named.join(least, "component", "left")
    return out.select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("least")).alias("component_id"),
    )


def _linked_sets(texts: DataFrame, percent: int, words: int, buckets: int) -> DataFrame:
    """Components of the graph whose nodes are the keys of distinct sets.

    Shingles are counted, and then gathered by set, in so many groups.
    """
    packed = "bucket int, keys binary, sizes binary, counts binary, tokens binary"
    shared = (
        texts.mapInArrow(_tokens_by_bucket(words, buckets), packed)
        .groupBy("bucket")
        .applyInArrow(_shared_tokens(buckets), packed + ", frequencies binary")
    )
    sets = stored(
        shared.groupBy("bucket").applyInArrow(
            _candidate_sets(percent), "key long, size int, shared int, bits binary, tokens binary, rare array<long>"
        ),
        "sets",
    )
    band = F.floor(F.log("size") / F.log(F.lit(100 / percent))) if percent < 100 else F.col("size")
    # Tokens of its own tell how far a copy has moved from what its group has in common.
    own = (F.col("size") - F.col("shared")) / F.col("size")
    tiles = sets.select("key", "size", "shared", own.alias("own"), band.alias("band"), F.posexplode("rare").alias("place", "token"))
    # Two sets that first meet in a token, by rarity, share no more than either has from there on. A document
    # that has too few left even for the smallest one of a tile has no partner there.
    tiles = tiles.withColumn("left", F.col("shared") - F.col("place")).drop("shared", "place")
    smallest = tiles.groupBy("token").agg(F.min("size").alias("smallest"), F.count("*").alias("n")).where("n > 1")
    tiles = tiles.join(smallest.drop("n"), "token").where(_leaves_enough(percent, "left", "size", "smallest"))
    tiles = stored(tiles.drop("smallest"), "tiles")
    pivots = (
        tiles.groupBy("token", "band")
        .agg(F.min_by("key", F.struct("own", "key")).alias("pivot"), F.count("*").alias("n"))
        .where("n > 1")
    )
    first = (
        tiles.join(pivots, ["token", "band"])
        .where("key <> pivot")
        .groupBy("key", "pivot")
        .count()
        .groupBy("key")
        .agg(F.max_by("pivot", F.struct("count", "pivot")).alias("b"))
        .withColumnRenamed("key", "a")
    )
    near = stored(_verified(first, sets, percent), "links")
    for attempt in range(PIVOT_ROUNDS):
        open_tiles = _open_tiles(tiles, near)
        # Another central document of each tile, from a different quarter each time, links most of what the first one missed.
        others = F.pmod(F.xxhash64("key", F.lit(attempt)), F.lit(4)) > 0
        pivots = open_tiles.groupBy("token").agg(
            F.min_by(F.struct("key", "size", "label"), F.struct(others, "own", "key")).alias("pivot")
        )
        again = (
            open_tiles.join(pivots, "token")
            .where(F.col("label") != F.col("pivot.label"))
            .where(_sizes_allow(percent, "size", "pivot.size"))
            .groupBy("key", F.col("pivot.key").alias("b"))
            .count()
            .groupBy(F.col("key").alias("a"))
            .agg(F.max_by("b", F.struct("count", "b")).alias("b"))
        )
        near = stored(near.unionByName(_verified(again, sets, percent)), "links")
    open_tiles = _open_tiles(tiles, near)
    left, right = open_tiles.alias("l"), open_tiles.alias("r")
    rest = (
        left.join(
            right,
            F.expr("l.token = r.token and l.key < r.key and l.label <> r.label")
            & _sizes_allow(percent, "l.size", "r.size")
            & _leaves_enough(percent, "l.left", "l.size", "r.size")
            & _leaves_enough(percent, "r.left", "l.size", "r.size"),
        )
        .select(F.col("l.key").alias("a"), F.col("r.key").alias("b"))
        .distinct()
    )
    return connected_components(near.unionByName(_verified(rest, sets, percent)))


def _sizes_allow(percent: int, one: str, other: str) -> Column:
    """Whether sets of these sizes can reach the threshold at all."""
    one, other = F.col(one).cast("long"), F.col(other).cast("long")
    return (100 * one >= percent * other) & (100 * other >= percent * one)


def _leaves_enough(percent: int, left: str, one: str, other: str) -> Column:
    """Whether so many common tokens suffice for the overlap that sets of these sizes need."""
    return (100 + percent) * F.col(left).cast("long") >= percent * (F.col(one).cast("long") + F.col(other))


def _open_tiles(tiles: DataFrame, near: DataFrame) -> DataFrame:
    """Rows of tiles whose documents the links so far leave in several components, with their component."""
    known = connected_components(near).toDF("key", "label")
    marked = tiles.join(known, "key", "left").withColumn("label", F.coalesce("label", "key"))
    apart = marked.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    return stored(marked.join(apart, "token", "left_semi").select("token", "key", "size", "left", "own", "label"), "open-tiles")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose sets are similar enough."""
    for column, test in (("bits", _may_reach), ("tokens", _reaches)):
        side = lambda name: sets.select(
            F.col("key").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("size", "shared", column))
        )
        pairs = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_filtered(column, test, percent), "a long, b long")
    return pairs


def _filtered(column: str, test, percent: int):
    @releasing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [f"{c}_{side}" for side in "ab" for c in ("size", "shared", column)]
            rows = zip(*(batch.column(name).to_pylist() for name in names))
            keep = pa.array([test(row, percent) for row in rows], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    return run


def _may_reach(row: tuple, percent: int) -> bool:
    """Whether the bitmaps leave room for the overlap that the threshold asks for.

    Each bit that only one side has stands for a token that the other side lacks.
    """
    size_a, shared_a, bits_a, size_b, shared_b, bits_b = row
    width = min(len(bits_a), len(bits_b))
    a, b = (np.bitwise_or.reduce(np.frombuffer(x, np.uint8).reshape(-1, width), axis=0) for x in (bits_a, bits_b))
    most = min(shared_a - int(np.bitwise_count(a & ~b).sum()), shared_b - int(np.bitwise_count(b & ~a).sum()))
    return (100 + percent) * most >= percent * (size_a + size_b)


def _reaches(row: tuple, percent: int) -> bool:
    size_a, _, tokens_a, size_b, _, tokens_b = row
    a, b = np.frombuffer(tokens_a, np.uint64), np.frombuffer(tokens_b, np.uint64)
    common = len(np.intersect1d(a, b, assume_unique=True))
    return (100 + percent) * common >= percent * (size_a + size_b)


def _distinct_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text on end, their number per text, and a key per text."""
    parts = [_shingles_of(part.column(0), words) for part in slices([pa.record_batch([texts], ["text"])], "text")]
    return tuple(np.concatenate(columns) for columns in zip(*parts))


def _shingles_of(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, bounds = ngram_hashes(*word_hashes(texts), words)
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        ordered = np.sort(hashes[start:end])
        sets.append(ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if end > start else ordered)
    sizes = np.array([len(x) for x in sets], dtype=np.int64)
    tokens = np.concatenate([*sets, np.zeros(0, np.uint64)])
    keys = np.zeros(len(sets), dtype=np.uint64)
    full = sizes > 0
    if full.any():
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])[full]
        keys[full] = mix(np.add.reduceat(mix(tokens + np.uint64(1)), starts) + sizes[full].astype(np.uint64))
    return tokens, sizes, keys.view(np.int64)


def _sets(words: int):
    @releasing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, sizes, keys = _distinct_shingles(batch.column("text"), words)
            yield pa.record_batch(
                {"id": batch.column("id"), "size": pa.array(sizes), "key": pa.array(keys, mask=sizes == 0)}
            )

    return run


def _tokens_by_bucket(words: int, buckets: int):
    """Pack the shingles of many documents into one row per bucket of the hash space."""

    @releasing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            tokens, sizes, keys = _distinct_shingles(batch.column("text"), words)
            # Exact copies within the slice are packed once.
            first = np.zeros(len(keys), dtype=bool)
            first[np.unique(keys, return_index=True)[1]] = True
            first &= sizes > 0
            tokens, keys, sizes = tokens[np.repeat(first, sizes)], keys[first], sizes[first]
            bucket = ((tokens >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)).astype(_number_type(buckets))
            order = np.argsort(bucket, kind="stable")
            yield _packed(bucket[order], np.repeat(np.arange(len(keys)), sizes)[order], keys, sizes, tokens[order] & _LOW)

    return run


def _number_type(buckets: int) -> type:
    """Numbers of 16 bits are sorted much faster."""
    return np.uint16 if buckets <= 1 << 16 else np.uint32


def _packed(bucket, owner, keys, sizes, tokens, frequencies=None) -> pa.RecordBatch:
    """One row per bucket from tokens ordered by bucket and owner; 6 bytes a token, or 8 with frequencies."""
    change = np.flatnonzero(np.concatenate([[True], (bucket[1:] != bucket[:-1]) | (owner[1:] != owner[:-1])])) if len(bucket) else np.zeros(0, int)
    counts = np.diff(np.append(change, len(bucket)))
    row = np.flatnonzero(np.concatenate([[True], np.diff(bucket[change].astype(np.int64)) != 0])) if len(change) else change
    ends = np.append(row[1:], len(change))
    at = np.append(change, len(bucket))
    wide = 6 if frequencies is None else 8
    raw = np.ascontiguousarray(tokens).view(np.uint8).reshape(-1, 8)[:, :wide]
    owners = owner[change]
    part = lambda values, kind: [values[a:b].astype(kind).tobytes() for a, b in zip(row, ends)]
    columns = {
        "bucket": pa.array(bucket[change][row].astype(np.int32)),
        "keys": pa.array(part(keys[owners], np.int64), pa.binary()),
        "sizes": pa.array(part(sizes[owners], np.int32), pa.binary()),
        "counts": pa.array(part(counts, np.int32), pa.binary()),
        "tokens": pa.array([raw[at[a] : at[b]].tobytes() for a, b in zip(row, ends)], pa.binary()),
    }
    if frequencies is not None:
        columns["frequencies"] = pa.array([frequencies[at[a] : at[b]].astype(np.int32).tobytes() for a, b in zip(row, ends)], pa.binary())
    return pa.record_batch(columns)


def _column(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)


def _shared_tokens(buckets: int):
    """Keep the tokens of a bucket that stand in two sets or more, packed by set."""

    @releasing_memory
    def run(table: pa.Table) -> pa.Table:
        high_bits = mix(np.array([table.column("bucket")[0].as_py()], dtype=np.uint64)) & ~_LOW
        keys, sizes, counts = (_column(table, *c) for c in (("keys", np.int64), ("sizes", np.int32), ("counts", np.int32)))
        raw = _column(table, "tokens", np.uint8).reshape(-1, 6)
        tokens = np.zeros((len(raw), 8), dtype=np.uint8)
        tokens[:, :6] = raw
        tokens = tokens.view(np.uint64).ravel()
        first = np.zeros(len(keys), dtype=bool)
        first[np.unique(keys, return_index=True)[1]] = True
        owner = np.repeat(np.where(first, np.arange(len(keys)), -1), counts)
        tokens, owner = tokens[owner >= 0], owner[owner >= 0]
        order = np.argsort(tokens)
        tokens, owner = tokens[order], owner[order]
        starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
        frequency = np.diff(np.append(starts, len(tokens)))
        frequency = np.repeat(frequency, frequency)
        keep = frequency > 1
        tokens, owner, frequency = tokens[keep] | high_bits, owner[keep], frequency[keep]
        goal = (keys[owner].view(np.uint64) % np.uint64(buckets)).astype(_number_type(buckets))
        order = np.lexsort((owner, goal))
        return pa.Table.from_batches([_packed(goal[order], owner[order], keys, sizes, tokens[order], frequency[order])])

    return run


def _candidate_sets(percent: int):
    """Gather each set's shared tokens; keep the sets that can have a partner, with their rarest tokens."""

    @releasing_memory
    def run(table: pa.Table) -> pa.Table:
        keys, sizes, counts = (_column(table, *c) for c in (("keys", np.int64), ("sizes", np.int32), ("counts", np.int32)))
        tokens, frequency = _column(table, "tokens", np.uint64), _column(table, "frequencies", np.int32)
        owner = np.repeat(np.arange(len(keys)), counts)
        order = np.argsort(keys[owner], kind="stable")
        tokens, frequency, owner = tokens[order], frequency[order], owner[order]
        own = keys[owner]
        starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        rows = []
        for start, end in zip(starts, np.append(starts[1:], len(own))):
            size = int(sizes[owner[start]])
            needed = -(-percent * size // 100)
            if end - start < needed:
                continue
            mine = tokens[start:end]
            # Tokens of no other set come first in the order by rarity.
            prefix = size - needed + 1 - (size - (end - start))
            rare = mine[np.lexsort((mine, frequency[start:end]))[:prefix]]
            mine = np.sort(mine)
            width = max(64, 1 << (4 * size - 1).bit_length())
            bits = np.zeros(width, dtype=bool)
            bits[mine & np.uint64(width - 1)] = True
            rows.append((own[start], size, len(mine), np.packbits(bits, bitorder="little").tobytes(), mine.tobytes(), rare.view(np.int64)))
        kinds = pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64())
        names = "key", "size", "shared", "bits", "tokens", "rare"
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.table({n: pa.array(list(c), k) for n, c, k in zip(names, columns, kinds)})

    return run
