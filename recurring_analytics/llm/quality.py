"""Select documents that resemble good text, by importance resampling.

Two generative models of hashed features, one of documents labelled as good and
one of the whole corpus, give each document an importance weight: the ratio of
its probabilities under the two. The highest weights are then drawn with Gumbel
noise (Gumbel top-k), which samples in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurring_analytics.llm.hashing import SPACE_SEPARATORS, ngram_hashes, text_bytes, words_in
from recurring_analytics.llm.storage import SMALL_SLICE_BYTES, releasing_memory, slices, stored

#: Hash buckets of the models; bucket 0 counts documents, and the upper half is for pairs of words.
BUCKETS = 1 << 19
_PAIRS = BUCKETS // 2
_BLOCK = 1 << 12
_ALNUM = bytes([*range(48, 58), *range(65, 91), *range(97, 123)])
_NOT_ALNUM = bytes(b for b in range(128) if b not in _ALNUM)
_MARKS_END = bytes(sorted({*SPACE_SEPARATORS, *_ALNUM}))


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of each feature bucket, and the noisy weight from which documents are selected."""

    ratios: np.ndarray
    temperature: float
    cut: float = -np.inf


def fit(
    docs: DataFrame,
    good: DataFrame,
    most_labels: int = 200_000,
    temperature: float = 0.1,
    loss_weight: float = 4.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ImportanceModel:
    """Fit both models and find how many documents to select.

    ``good`` has a document id and a boolean ``good``; at most ``most_labels``
    labelled ids are used, those with the smallest hashes. An id with several
    labels is good if all of them say so; null labels are ignored. Feature counts
    of the corpus cover all documents. The number selected is that of documents
    above the weight which best separates the labelled ones, where losing a
    good document counts ``loss_weight`` times; good documents are weighed for
    this as if they were not among the labelled ones. ``temperature`` scales the
    noise: 1 samples by the weights as they are, 0 takes the highest ones.
    Without labels of both kinds every document is selected.
    """
    labels = (
        good.where("good is not null").groupBy(F.col(id_column).cast("long").alias("id")).agg(F.min("good").alias("good"))
        .where("id is not null").orderBy(F.xxhash64("id"), "id").limit(most_labels)
    ).toArrow()
    ids, is_good = labels["id"].to_numpy(), labels["good"].to_numpy().astype(bool)
    if is_good.all() or not is_good.any():
        return ImportanceModel(np.zeros(BUCKETS, np.float32), temperature)
    target = np.sort(ids[is_good])
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sums = texts.mapInArrow(_counts(target), "block int, counts binary").groupBy("block").applyInArrow(_summed, "block int, counts binary").toArrow()
    counts = np.zeros((BUCKETS // _BLOCK, 2, _BLOCK))
    for block, raw in zip(sums["block"].to_pylist(), sums["counts"].to_pylist()):
        counts[block] = np.frombuffer(raw, np.int64).reshape(2, _BLOCK)
    raw, wanted = counts.transpose(1, 0, 2).reshape(2, BUCKETS)
    model = ImportanceModel(_ratios(raw, wanted), temperature)
    sums = {"log_weight": model.ratios, "unseen_weight": _ratios(raw, np.maximum(wanted - 1, 0))}
    weights = stored(_weighed(texts, model.temperature, "text", sums).drop("text"), "weights")
    # Bounded by most_labels, repeated ids aside.
    known = docs.sparkSession.createDataFrame(labels)
    judged = weights.join(F.broadcast(known), "id").groupBy("id").agg(F.first(F.when(F.col("good"), F.col("unseen_weight")).otherwise(F.col("log_weight"))).alias("w"), F.first("good").alias("good")).toArrow()
    best = _separating_weight(judged["w"].to_numpy(), judged["good"].to_numpy().astype(bool), loss_weight)
    wanted_rows = weights.where(F.col("log_weight") >= float(best)).count()
    return ImportanceModel(model.ratios, temperature, kth_largest(weights, "noisy_weight", wanted_rows))


def weigh(docs: DataFrame, model: ImportanceModel, text_column: str = "text") -> DataFrame:
    """The documents with ``log_weight``, ``noisy_weight`` and ``selected`` (replacing columns of these names).

    Null and empty texts have no features and a weight of 0. The noise follows
    from the text, so equal texts are selected alike and a repeated run gives
    the same selection.
    """
    weighed = _weighed(docs.drop("selected"), model.temperature, text_column, {"log_weight": model.ratios})
    return weighed.withColumn("selected", F.col("noisy_weight") >= F.lit(float(model.cut)))


def _weighed(docs: DataFrame, temperature: float, text_column: str, sums: dict[str, np.ndarray]) -> DataFrame:
    """The documents with a column for each sum of feature ratios, and the first sum with noise as ``noisy_weight``."""
    names = [*sums, "noisy_weight"]
    rows = docs.drop(*names).withColumn("__noise", F.xxhash64(F.col(text_column), F.lit(7)))
    schema = T.StructType([*rows.drop("__noise").schema.fields, *(T.StructField(name, T.DoubleType()) for name in names)])

    @releasing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column, SMALL_SLICE_BYTES):
            doc, feature = features(batch.column(text_column))
            weights = [np.bincount(doc, ratios[feature], minlength=batch.num_rows) for ratios in sums.values()]
            uniform = ((batch.column("__noise").to_numpy().view(np.uint64) >> np.uint64(11)) + 0.5) / 2.0**53
            noisy = weights[0] - temperature * np.log(-np.log(uniform))
            kept = [c for c in batch.schema.names if c != "__noise"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *map(pa.array, weights), pa.array(noisy)], names=[*kept, *names]
            )

    return rows.mapInArrow(run, schema)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text: (text, bucket) pairs.

    Features are words, pairs of adjoining words, runs of punctuation marks and,
    as a sign of poor text in any language, a run of one to three words that
    follows itself five times.
    """
    data, offsets = text_bytes(texts)
    count = len(offsets) - 1
    pairs = [np.arange(count) * BUCKETS]
    if len(data):
        for kind, separators in enumerate((_NOT_ALNUM, _MARKS_END)):
            _, hashes, bounds = words_in(data, offsets, separators, kind == 0)
            owner = np.repeat(np.arange(count), np.diff(bounds))
            pairs.append(owner * BUCKETS + 2 + ((hashes + np.uint64(kind)) % np.uint64(_PAIRS - 2)).astype(np.int64))
            if kind == 0:
                joined, joined_bounds = ngram_hashes(hashes, bounds, 2)
                joined_owner = np.repeat(np.arange(count), np.diff(joined_bounds))
                pairs.append(joined_owner * BUCKETS + _PAIRS + (joined % np.uint64(_PAIRS)).astype(np.int64))
                pairs += [owner[p:][_repeats(hashes, owner, p)] * BUCKETS + 1 for p in (1, 2, 3)]
    distinct = np.unique(np.concatenate(pairs))
    return distinct // BUCKETS, distinct % BUCKETS


def _repeats(hashes: np.ndarray, owner: np.ndarray, period: int) -> np.ndarray:
    """Words that end six rounds of the same ``period`` words."""
    same = (hashes[period:] == hashes[:-period]) & (owner[period:] == owner[:-period])
    run = np.cumsum(same)
    out = np.zeros(len(same), dtype=bool)
    out[5 * period :] = run[5 * period :] - run[: -5 * period] == 5 * period
    return out


def _counts(target: np.ndarray):
    """Document frequencies of all buckets in a partition, for the corpus and for the target."""

    @releasing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in slices(batches, "text", SMALL_SLICE_BYTES):
            doc, feature = features(batch.column("text"))
            inside = np.isin(batch.column("id").fill_null(-1).to_numpy(), target) & batch.column("id").is_valid().to_numpy(zero_copy_only=False)
            counts[0] += np.bincount(feature, minlength=BUCKETS)
            counts[1] += np.bincount(feature[inside[doc]], minlength=BUCKETS)
        blocks = np.ascontiguousarray(counts.reshape(2, -1, _BLOCK).transpose(1, 0, 2))
        yield pa.record_batch({"block": pa.array(range(len(blocks)), pa.int32()), "counts": pa.array([b.tobytes() for b in blocks], pa.binary())})

    return run


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, block = np.zeros(2 * _BLOCK, dtype=np.int64), None
    for batch in batches:
        for key, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            block = key
            total += np.frombuffer(raw, np.int64)
    yield pa.record_batch({"block": pa.array([block], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})


def _ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratios of all buckets, shrunk by how likely chance alone explains them.

    They are halved at three standard deviations, and at four for pairs of
    words, of which a text has many rare ones.
    """
    expected = corpus * (target[0] / max(corpus[0], 1))
    halved_at = np.where(np.arange(BUCKETS) < _PAIRS, 3, 4)
    evidence = (np.abs(target - expected) / (halved_at * np.sqrt(expected + 1))) ** 6
    return (np.log((target + 1) / (expected + 1)) * evidence / (evidence + 1)).astype(np.float32)


def _separating_weight(weights: np.ndarray, good: np.ndarray, loss_weight: float) -> float:
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    lost = np.cumsum(good) / max(good.sum(), 1)
    caught = np.cumsum(~good) / max((~good).sum(), 1)
    last = np.append(weights[1:] != weights[:-1], True)
    gain = np.where(last, caught - loss_weight * lost, -np.inf)
    best = int(np.argmax(gain)) if len(gain) else 0
    if not len(gain) or gain[best] <= 0 or best + 1 == len(weights):
        return -np.inf
    return (weights[best] + weights[best + 1]) / 2


def kth_largest(frame: DataFrame, column: str, k: int, bins: int = 4096, rounds: int = 4) -> float:
    """A value that k rows reach, found by refining a histogram; rows within the last bin tie."""
    low, high, rows = frame.agg(F.min(column), F.max(column), F.count(column)).first()
    if not rows or k >= rows:
        return -np.inf
    if k <= 0:
        return np.inf
    for _ in range(rounds):
        width = (high - low) / bins
        if not width > 0:
            break
        number = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        counts = frame.where(F.col(column).between(low, high)).groupBy(number.alias("bin")).count().toArrow()
        above = 0
        for row in sorted(counts.to_pylist(), key=lambda r: -r["bin"]):
            if above + row["count"] >= k:
                low, high, k = low + row["bin"] * width, low + (row["bin"] + 1) * width, k - above
                break
            above += row["count"]
    return low
