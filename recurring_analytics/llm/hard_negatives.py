"""Hard negatives: for an anchor and a similar row of its label, rows of other labels that score nearly as high.

Anchors meet all rows block by block. A first pass finds each anchor's
positives, its best rows of the same label. A second one leaves, of each block,
the best rows of other labels in every positive's score window; no other row of the
block can be among the answers. What is left is sorted by a key of
anchor, descending score and id while it is shuffled. A task then reads its
anchors as one stream: a positive opens a window, and rows of other labels go to
the open windows until each has its number. No anchor is ever held as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurring_analytics.llm.storage import partitions, stored

#: Anchors and rows that a task scores at a time.
ANCHOR_BLOCK, ROW_BLOCK = 4096, 16384

_SCORED = "anchor_id long, score long, positive boolean, vec_id long"


def mine_hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """The first ``negatives`` rows of other labels for each of an anchor's first ``positives`` of its own.

    Both inputs hold ``vec_id``, ``label`` and ``vector``, an array of long;
    shorter vectors count as padded with zeros. A row's score is its inner
    product with the anchor, which must stay below 2^56; higher scores come
    first and ties go to the smaller vec_id. A negative
    scores at most as high as the positive and at least ``least_percent``
    hundredths of that. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score. Rows with a null id, label,
    vector or component take no part. Rows with the anchor's id are not
    compared with it; other repeated rows count each, and anchors with one id
    count once.
    """
    sound = "vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)"
    take = lambda frame: frame.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "vector").where(sound)
    asked = take(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    asked, given = stored(asked, "anchors"), stored(take(rows), "rows")
    size = lambda frame: frame.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    (n_asked, width), (n_given, other_width) = size(asked), size(given)
    groups, cells, width = -(-n_asked // ANCHOR_BLOCK) or 1, -(-n_given // ROW_BLOCK) or 1, max(width, other_width)
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    asked, given = (frame.withColumn("vector", padded) for frame in (asked, given))
    each = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    # Rows go to blocks by their place in the table, so no label or vector can fill one.
    cell = F.pmod(F.monotonically_increasing_id(), F.lit(cells)).cast("int").alias("cell")
    given = given.select("*", cell).select("*", each(groups, "group")).groupBy("group", "cell")
    asked = asked.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
    meet = lambda frame, scoring: given.cogroup(frame.select("*", each(cells, "cell")).groupBy("group", "cell")).applyInArrow(scoring, _SCORED)

    best = _in_order(meet(asked, _best_positives(positives))).mapInArrow(_first_of_each(positives), _SCORED)
    best = stored(best, "positives")
    windows = best.groupBy("anchor_id").agg(F.collect_list("score").alias("scores")).withColumnRenamed("anchor_id", "vec_id")
    near = meet(asked.join(windows, "vec_id"), _near_negatives(negatives, least_percent))
    found = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return _in_order(best.unionByName(near)).mapInArrow(_windows(negatives, least_percent), found)


def _in_order(scored: DataFrame) -> DataFrame:
    """Each anchor's rows in one partition, the highest score first; of equal scores, positives first, then by id."""
    return scored.repartition(partitions(scored.sparkSession), "anchor_id").sortWithinPartitions(
        "anchor_id", F.desc("score"), F.desc("positive"), "vec_id"
    )


def _scores(rows: pa.Table, anchors: pa.Table) -> np.ndarray:
    """Inner product of every anchor with every row, exactly."""
    matrix = lambda table: table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    asked, given = matrix(anchors), matrix(rows)
    largest = [float(np.abs(m).max(initial=0)) for m in (asked, given)]
    if largest[0] * largest[1] * asked.shape[1] < 2**53:
        # All sums are whole numbers that doubles hold exactly.
        asked, given = asked.astype(np.float64), given.astype(np.float64)
    return (asked @ given.T).astype(np.int64)


def _first(score: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the n highest scores, ties by id."""
    if len(score) > n:
        # All that reach the n-th highest score, so that ties are settled by id alone.
        reach = np.flatnonzero(score >= np.partition(score, len(score) - n)[len(score) - n])
    else:
        reach = np.arange(len(score))
    return reach[np.lexsort((ids[reach], -score[reach]))[:n]]


def _block(rows: pa.Table, anchors: pa.Table, choose, positive: bool) -> pa.Table:
    """What ``choose`` takes of a block for each anchor, given its number, scores, ids and which labels are equal."""
    parts = [np.zeros((3, 0), dtype=np.int64)]
    if len(rows) and len(anchors):
        ids, names = rows["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
        labels = pa.chunked_array([*rows["label"].chunks, *anchors["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
        label, own = labels[: len(ids)], labels[len(ids) :]
        for start in range(0, len(names), 256):
            scores = _scores(rows, anchors.slice(start, 256))
            for i, score in enumerate(scores, start):
                at = choose(i, score, ids, (label == own[i]) & (ids != names[i]), label != own[i])
                parts.append(np.stack([np.full(len(at), names[i]), score[at], ids[at]]))
    anchor, score, vec_id = np.concatenate(parts, axis=1)
    flag = pa.array(np.full(len(anchor), positive))
    return pa.table([pa.array(anchor), pa.array(score), flag, pa.array(vec_id)], names=["anchor_id", "score", "positive", "vec_id"])


def _best_positives(n: int):
    def choose(_, score, ids, same, other):
        at = np.flatnonzero(same)
        return at[_first(score[at], ids[at], n)]

    return lambda rows, anchors: _block(rows, anchors, choose, True)


def _near_negatives(n: int, least_percent: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        windows = anchors["scores"].to_pylist()

        def choose(i, score, ids, same, other):
            chosen = [np.zeros(0, dtype=np.int64)]
            for top in set(windows[i]):
                at = np.flatnonzero(other & (score <= top) & (100 * score >= least_percent * top))
                chosen.append(at[_first(score[at], ids[at], n)])
            return np.unique(np.concatenate(chosen))

        return _block(rows, anchors, choose, False)

    return run


def _first_of_each(n: int):
    """The first n rows of every anchor in a sorted stream."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, seen = None, 0
        for batch in batches:
            keep = []
            for name in batch.column("anchor_id").to_pylist():
                anchor, seen = name, seen + 1 if name == anchor else 1
                keep.append(seen <= n)
            yield batch.filter(pa.array(keep, pa.bool_()))

    return run


def _windows(n: int, least_percent: int):
    """Give each positive of a sorted stream the first n rows of other labels in its window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            found = []
            for name, score, positive, vec_id in zip(*(c.to_pylist() for c in batch.columns)):
                if name != anchor:
                    anchor, windows = name, []
                if positive:
                    windows.append([vec_id, score, 0])
                    continue
                # Scores only fall from here on, so a window that this row is too low for stays closed.
                windows = [w for w in windows if w[2] < n and 100 * score >= least_percent * w[1]]
                for window in windows:
                    window[2] += 1
                    found.append((anchor, window[0], window[2], vec_id, window[1], score))
            columns = [*zip(*found)] or [()] * 6
            names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
            kinds = [pa.int32() if c == "rank" else pa.int64() for c in names]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return run
