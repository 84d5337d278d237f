"""Remove passages that several documents share, keeping the first copy.

From every line starts a shortest run of whole lines with enough words, and at
every line ends one. Together these runs cover each line of every longer
passage, so two documents share a passage exactly where they share such runs.
Runs with equal hashes are compared line by line before anything is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurring_analytics.llm.hashing import LINE_SEPARATORS, SPACE_SEPARATORS, mix, text_bytes, words_in
from recurring_analytics.llm.storage import SMALL_SLICE_BYTES, broadcast_if_small, releasing_memory, slices, stored

_FACTOR = np.uint64(0x9FB21C651E98DF25)


def remove_shared_passages(
    docs: DataFrame,
    least_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The documents without passages of whole lines that an earlier document has.

    A passage has ``least_words`` words or more, which may be spread over any
    number of lines; empty lines do not count. Of the documents that hold it, the
    one with the smallest id (a null id comes last) keeps it. Repeats within one
    document stay. Rows equal in id and text count as one document and keep the
    same text. Null and empty texts are returned as they are.

    Adds ``removed_words`` (replacing a column of that name); a document whose
    every line was shared is left with an empty text.
    """
    row = F.xxhash64(id_column, text_column)
    texts = docs.select(
        row.alias("row"), F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")
    )
    pieces = stored(
        texts.mapInArrow(_pieces(least_words), "key long, row long, id long, start int, end int"), "pieces"
    )
    place = F.struct(F.col("id").isNull().alias("last"), "id", "row", "start", "end")
    shared = (
        pieces.groupBy("key")
        .agg(F.min(place).alias("first"), F.min("row").alias("low"), F.max("row").alias("high"))
        .where("low <> high")
        .select("key", "first")
    )
    later = pieces.join(shared, "key").where("row <> first.row")
    origin = [F.col(f"first.{name}").alias(f"from_{name}") for name in ("row", "start", "end")]
    places = later.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end", "key", *origin))).alias("pieces"))
    repeats = stored(places.mapInArrow(_covering, "row long, start int, end int, key long, from_row long, from_start int, from_end int"), "repeats")
    # Only the passages' own bytes are moved for the comparison, and only their places to the texts.
    place = ["key", "row", "start", "end"]
    own = repeats.select(*place)
    origins = repeats.select("key", *(F.col(f"from_{name}").alias(name) for name in place[1:]))
    wanted = own.union(origins).groupBy("row").agg(F.collect_set(F.struct("key", "start", "end")).alias("places"))
    wanted = broadcast_if_small(stored(wanted, "places"))
    part = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("end") - F.col("start"))
    copies = (
        texts.join(wanted, "row")
        .select("row", "text", F.inline("places"))
        .select(*place, F.regexp_replace(part.cast("string"), "\n+", "\n").alias("copy"))
        .dropDuplicates(place)
    )
    copies = stored(copies, "copies")
    first = copies.select("key", *(F.col(name).alias(f"from_{name}") for name in place[1:]), F.col("copy").alias("from_copy"))
    equal = repeats.join(copies, place).join(first, [c for c in first.columns if c != "from_copy"]).where("copy = from_copy")
    cuts = broadcast_if_small(stored(equal.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("cuts")), "cuts"))
    out = docs.withColumn("__row", row).join(cuts.toDF("__row", "__cuts"), "__row", "left")
    changed = F.arrow_udf(_without, "text string, removed long")
    # Texts that stay as they are never leave the JVM.
    out = out.withColumn("__changed", changed(F.when(F.col("__cuts").isNotNull(), F.col(text_column).cast("string")), "__cuts"))
    return (
        out.withColumn(text_column, F.coalesce("__changed.text", F.col(text_column)))
        .withColumn("removed_words", F.coalesce("__changed.removed", F.lit(0).cast("long")))
        .drop("__row", "__cuts", "__changed")
    )


def _pieces(least_words: int):
    """The shortest runs of lines with enough words, with a hash of their lines and their place in bytes."""

    @releasing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SMALL_SLICE_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            if not len(data):
                continue
            starts, lines, bounds = words_in(data, offsets, LINE_SEPARATORS, False)
            if not len(starts):
                continue
            doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            breaks = np.flatnonzero(data == 0x0A)
            following = np.append(breaks, len(data))[np.searchsorted(breaks, starts)]
            ends = np.minimum(following, offsets[doc + 1])
            word_starts, _, _ = words_in(data, offsets, SPACE_SEPARATORS, False)
            words = np.searchsorted(word_starts, ends) - np.searchsorted(word_starts, starts)
            first, last = shortest_runs(words, doc, least_words)
            rows = pa.array(doc[first])
            yield pa.record_batch(
                {
                    "key": pa.array(_range_hashes(lines, first, last).view(np.int64)),
                    "row": batch.column("row").take(rows),
                    "id": batch.column("id").take(rows),
                    "start": pa.array((starts[first] - offsets[doc[first]]).astype(np.int32)),
                    "end": pa.array((ends[last] - offsets[doc[first]]).astype(np.int32)),
                }
            )

    return run


def shortest_runs(words: np.ndarray, doc: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last line of the shortest run with enough words from every line on, and up to every line."""
    index = np.arange(len(words))
    total = np.append(0, np.cumsum(words))
    until = np.searchsorted(total, total[:-1] + least_words) - 1
    since = np.searchsorted(total, total[1:] - least_words, side="right") - 1
    forward = until < len(words)
    forward[forward] = doc[until[forward]] == doc[forward]
    backward = since >= 0
    backward[backward] = doc[since[backward]] == doc[backward]
    # A run that is the shortest both ways counts once.
    backward[backward] = until[since[backward]] != index[backward]
    return np.concatenate([index[forward], since[backward]]), np.concatenate([until[forward], index[backward]])


def _range_hashes(lines: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of the lines from first to last, which does not depend on what stands before."""
    inverse = np.uint64(pow(int(_FACTOR), -1, 2**64))
    steps = lambda base: np.multiply.accumulate(np.append(np.uint64(1), np.full(len(lines), base, dtype=np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(lines * steps(_FACTOR)[:-1], dtype=np.uint64))
    return mix((sums[last + 1] - sums[first]) * steps(inverse)[first] + (last - first).astype(np.uint64))


def _covering(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text's pieces, sorted by place, as few as cover the same lines."""
    for batch in batches:
        lists = batch.column("pieces")
        pieces = lists.flatten()
        owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        chosen = pa.array(cover(owner, pieces.field("start").to_numpy(), pieces.field("end").to_numpy()), pa.int64())
        fields = ("start", "end", "key", "from_row", "from_start", "from_end")
        picked = pieces.take(chosen)
        yield pa.record_batch({"row": batch.column("row").take(pa.array(owner).take(chosen))} | {f: picked.field(f) for f in fields})


def cover(owner: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[int]:
    """Numbers of the fewest ranges, given by owner and start, that cover what all of an owner's ranges cover."""
    chosen: list[int] = []
    text, covered, best, reach = -1, -1, -1, -1
    for number, (own, start, end) in enumerate(zip(owner.tolist(), starts.tolist(), ends.tolist())):
        if best >= 0 and (own != text or start > covered):
            chosen.append(best)
            covered, best = reach, -1
        if own != text or start > covered:
            text, covered, reach = own, start, start
        if end > reach:
            best, reach = number, end
    return chosen + [best] * (best >= 0)


def _without(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """The texts without the ranges to cut, and the words removed; null where there is nothing to cut."""
    changed = []
    for text, ranges in zip(texts.to_pylist(), cuts.to_pylist()):
        if ranges is None or text is None:
            changed.append(None)
            continue
        kept, gone = cut_out(text.encode("utf-8"), [(r["start"], r["end"]) for r in ranges])
        changed.append({"text": kept.decode("utf-8"), "removed": gone})
    return pa.array(changed, pa.struct([("text", pa.string()), ("removed", pa.int64())]))


def cut_out(raw: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without those ranges, and the words removed."""
    joined: list[list[int]] = []
    for start, end in sorted(ranges):
        if joined and not raw[joined[-1][1] : start].strip(b"\n"):
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    kept, at, gone = [], 0, 0
    for start, end in joined:
        kept.append(raw[at:start])
        gone += len(raw[start:end].split())
        # The passage's line break goes with it.
        at = end + (raw[end : end + 1] == b"\n")
    kept.append(raw[at:])
    return b"".join(kept), gone
