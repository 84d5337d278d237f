"""Exact top-k search by inner product over integer vectors.

Every query is scored against every candidate, block by block. Which score the
k-th best candidate has is found by histograms: each round counts the scores of
all blocks in equal bins, keeps the bin that holds the k-th one and divides it
again, until a bin is one score wide. A last pass takes the candidates that
reach it, and ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurring_analytics.llm.storage import stored

#: Bins of a histogram; each round narrows the search by this factor.
BINS = 1024
#: Queries and candidates that one task scores at a time.
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 16384


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The k highest inner products of each query: query_id, rank (from 1), vec_id and score.

    Both inputs hold ``vec_id`` and ``vector``, an array of long. Candidates
    with the query's own id are left out. Ties go to the smaller vec_id;
    repeated rows are candidates of their own, while repeated queries with one
    id count once (the smallest vector). Null ids, null vectors and vectors
    with null components take no part; a shorter vector counts as padded with
    zeros. Queries with fewer than k candidates get all of them. Scores must
    fit a 64-bit integer.
    """
    sound = lambda frame: frame.select("vec_id", "vector").where(
        "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    )
    asked = sound(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked, given = stored(asked, "queries"), stored(sound(candidates), "candidates")
    count = lambda frame: frame.agg(
        F.count("*"), F.coalesce(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)), F.lit(0.0)), F.coalesce(F.max(F.size("vector")), F.lit(0))
    ).first()
    (n_asked, square_asked, _), (n_given, square_given, _) = count(asked), count(given)
    groups, cells = -(-n_asked // QUERY_BLOCK) or 1, -(-n_given // CANDIDATE_BLOCK) or 1
    # No inner product exceeds the product of the largest norms.
    bound = int((square_asked * square_given) ** 0.5 * (1 + 1e-9)) + 1
    # Equal vectors and equal ids spread over all cells by their row's place.
    given = stored(given.withColumn("cell", F.pmod(F.monotonically_increasing_id(), F.lit(cells)).cast("int")), "cells")
    given = given.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).groupBy("group", "cell")
    asked = asked.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
    state = asked.withColumn("low", F.lit(-bound)).withColumn("above", F.lit(0).cast("long"))
    span = 2 * bound + 1
    width = -(-span // BINS)
    each_cell = F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("cell")
    while True:
        pairs = given.cogroup(state.select("*", each_cell).groupBy("group", "cell"))
        counts = pairs.applyInArrow(_histograms(k, width, span), "vec_id long, bin int, n long").groupBy("vec_id", "bin").agg(F.sum("n").alias("n"))
        upward = Window.partitionBy("vec_id").orderBy(F.desc("bin"))
        reached = (
            counts.join(state.select("vec_id", "above"), "vec_id")
            .withColumn("so_far", F.sum("n").over(upward) + F.col("above"))
            .where(F.col("so_far") >= k)
            .groupBy("vec_id")
            .agg(F.max_by(F.struct("bin", (F.col("so_far") - F.col("n")).alias("above")), "bin").alias("found"))
        )
        state = state.join(reached, "vec_id", "left").select(
            "vec_id",
            "vector",
            "group",
            # With fewer than k candidates in all, the lowest bin takes every one.
            (F.col("low") + F.coalesce("found.bin", F.lit(0)) * F.lit(width)).alias("low"),
            F.coalesce("found.above", "above").alias("above"),
        )
        state = stored(state, "kth-scores")
        if width == 1:
            break
        span, width = width, -(-width // BINS)
    best = given.cogroup(state.select("*", each_cell).groupBy("group", "cell")).applyInArrow(_reaching(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width, in doubles where all products stay exact in them."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _scores(candidates: pa.Table, queries: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of some candidates and their scores for all queries, a few thousand candidates at a time."""
    longest = lambda t: max((len(v) for v in t["vector"].to_pylist()), default=0)
    width = max(longest(candidates), longest(queries))
    asked, given = _matrix(queries["vector"], width), _matrix(candidates["vector"], width)
    largest = [float(np.abs(m).max(initial=0)) for m in (asked, given)]
    if largest[0] * largest[1] * width < 2**53:
        asked, given = asked.astype(np.float64), given.astype(np.float64)
    ids = candidates["vec_id"].to_numpy()
    for start in range(0, len(ids), 2048):
        yield ids[start : start + 2048], (asked @ given[start : start + 2048].T).astype(np.int64)


def _histograms(k: int, width: int, span: int):
    """Scores of a block per query and bin, from the highest bin down to where k are reached."""

    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        ids, low = queries["vec_id"].to_numpy(), queries["low"].to_numpy()
        counts = np.zeros((len(ids), BINS), dtype=np.int64)
        if len(ids) and len(candidates):
            for given, scores in _scores(candidates, queries):
                over = scores - low[:, None]
                bins = over // width
                use = (over >= 0) & (over < span) & (given != ids[:, None])
                counts += np.bincount((bins + np.arange(len(ids))[:, None] * BINS)[use], minlength=counts.size).reshape(counts.shape)
        higher = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, number = np.nonzero((counts > 0) & (higher < k))
        return pa.table({"vec_id": pa.array(ids[query]), "bin": pa.array(number.astype(np.int32)), "n": pa.array(counts[query, number])})

    return run


def _reaching(k: int):
    """Candidates of a block with at least the k-th score, k for each query at most."""

    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        ids, low = queries["vec_id"].to_numpy(), queries["low"].to_numpy()
        found = [np.zeros((3, 0), dtype=np.int64)]
        if len(ids) and len(candidates):
            for given, scores in _scores(candidates, queries):
                query, at = np.nonzero((scores >= low[:, None]) & (given != ids[:, None]))
                found.append(np.stack([query, given[at], scores[query, at]]))
        query, vec_id, score = np.concatenate(found, axis=1)
        order = np.lexsort((vec_id, -score, query))
        query, vec_id, score = query[order], vec_id[order], score[order]
        keep = np.arange(len(query)) - np.searchsorted(query, query) < k
        return pa.table([pa.array(c[keep]) for c in (ids[query], vec_id, score)], names=["query_id", "vec_id", "score"])

    return run
