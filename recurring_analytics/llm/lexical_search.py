"""Ranked lexical search: the best documents for every item of a query set.

Items and documents meet as dense matrices. A tile of items has a compact
vocabulary of its own; its matrix holds each term's weight where an item has
the term. A tile of documents holds each term's impact, which grows with its
number in the document and falls with the document's length. Their product is the
score of every item with every document. Weights and impacts are whole numbers,
and the vocabulary is cut so that partial sums stay below 2^53, where 64-bit
floats are exact.

Documents are read twice and never shuffled: once to count terms, once to score.
Each task keeps only the best documents per item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from recurring_analytics.llm.hashing import word_hashes
from recurring_analytics.llm.storage import slices

#: Bytes between terms: all of ASCII but digits and letters.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())

#: Terms of items held at once, by the driver and each task; more items take further passes.
TERMS_AT_ONCE = 1 << 20
#: Items and documents in a tile.
ITEM_TILE, DOCUMENT_TILE = 16, 1024

#: No term can have a larger impact.
_TOP_IMPACT = 1_000_000


def rank_documents(
    items: DataFrame, docs: DataFrame, k: int = 10, item_id: str = "item_id", doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The k best documents with a score above 0 for each item: item_id, rank (from 1), doc_id and score.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII,
    with A-Z lower-cased. With N documents that have terms, L terms in all of them
    and df documents holding a term, its weight is
    floor(1000 ln((2N + 2) / (2df + 1))). In a document of n terms that has it tf
    times it adds weight * (10^9 tf div (1000 tf + 8m)) to the score, where
    m = 10 + 90nN div L; every term of an item counts once. Ties go to the smaller
    doc_id. Rows with one item_id are one item, NULL included. Null texts have no
    terms, items without terms no results, and documents without an id take no
    part. Terms are compared by 64-bit hashes.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).where("id is not null")
    asked = items.select(F.col(item_id).alias("item_id"), F.col(text).cast("string").alias("text"))
    kind = asked.schema["item_id"].dataType.simpleString()
    terms = asked.mapInArrow(_item_terms, f"item_id {kind}, term long").groupBy("item_id").agg(F.collect_set("term").alias("terms"))
    best = docs.sparkSession.createDataFrame([], f"item_id {kind}, doc_id long, score long")
    for ids, of_items in _blocks(terms):
        search = _scoring(pa.array(ids, to_arrow_type(asked.schema["item_id"].dataType)), _weighed(texts, of_items), k)
        best = best.unionByName(texts.mapInArrow(search, best.schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


class Weighed(NamedTuple):
    """Items' terms with what the documents say of them."""

    of_items: list[np.ndarray]  # each item's places in the vocabulary
    vocabulary: np.ndarray  # sorted hashes
    weights: np.ndarray
    documents: int
    length: int  # terms of all documents


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, bounds = word_hashes(batch.column("text"), SEPARATORS)
        owners = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        yield pa.record_batch({"item_id": batch.column("item_id").take(pa.array(owners)), "term": pa.array(hashes.view(np.int64))})


def _blocks(terms: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Items in blocks of a bounded number of terms: their ids and their hashes. A longer item stands alone."""
    ids, hashes, size = [], [], 0
    for row in terms.toLocalIterator():
        if ids and size + len(row.terms) > TERMS_AT_ONCE:
            yield ids, hashes
            ids, hashes, size = [], [], 0
        ids.append(row.item_id)
        hashes.append(np.array(row.terms, dtype=np.int64).view(np.uint64))
        size += len(row.terms)
    if ids:
        yield ids, hashes


def _weighed(texts: DataFrame, of_items: list[np.ndarray]) -> Weighed:
    """Count the documents that hold each term, all documents and all their terms."""
    vocabulary = np.unique(np.concatenate(of_items))
    counted = texts.mapInArrow(_counting(vocabulary), "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(len(vocabulary) + 2, dtype=np.int64)
    totals[counted["place"].to_numpy()] = counted["n"].to_numpy()
    *holding, documents, length = totals.tolist()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding], dtype=np.float64)
    return Weighed([np.searchsorted(vocabulary, x) for x in of_items], vocabulary, weights, documents, length)


def _tile(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms per text; then, ordered by place in the vocabulary, each text's terms from there: place, text and number."""
    hashes, bounds = word_hashes(texts, SEPARATORS)
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[place] == hashes
    lengths = np.diff(bounds)
    both, times = np.unique(place[known] * len(texts) + np.repeat(np.arange(len(texts)), lengths)[known], return_counts=True)
    return lengths, *np.divmod(both, max(len(texts), 1)), times


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        for start in range(0, batch.num_rows, DOCUMENT_TILE):
            yield batch.slice(start, DOCUMENT_TILE)


def _counting(vocabulary: np.ndarray):
    """Documents of a partition per term, and behind the vocabulary all documents and all terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 2, dtype=np.int64)
        for batch in _tiles(batches):
            lengths, place, _, _ = _tile(batch.column("text"), vocabulary)
            totals[:-2] += np.bincount(place, minlength=len(vocabulary))
            totals[-2:] += np.count_nonzero(lengths), lengths.sum()
        found = np.flatnonzero(totals)
        yield pa.record_batch({"place": pa.array(found.astype(np.int32)), "n": pa.array(totals[found])})

    return run


def _scoring(ids: pa.Array, items: Weighed, k: int):
    """The k best documents of a partition for each item."""
    # Terms multiplied at a time, so few that no sum of their products reaches 2^53.
    at_once = min(4096, 2**53 // int(items.weights.max() * _TOP_IMPACT + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(ids), k)
        for batch in _tiles(batches):
            lengths, place, text, times = _tile(batch.column("text"), items.vocabulary)
            m = 10 + 90 * lengths * items.documents // max(items.length, 1)
            impact = 10**9 * times // (1000 * times + 8 * m[text])
            names = batch.column("id").to_numpy()
            for first in range(0, len(ids), ITEM_TILE):
                of_items = items.of_items[first : first + ITEM_TILE]
                scores = np.zeros((len(of_items), len(names)), dtype=np.int64)
                compact, column = np.unique(np.concatenate(of_items), return_inverse=True)
                row = np.repeat(np.arange(len(of_items)), [len(x) for x in of_items])
                for start in range(0, len(compact), at_once):
                    part = compact[start : start + at_once]
                    weights, impacts = np.zeros((len(of_items), len(part))), np.zeros((len(part), len(names)))
                    here = (column >= start) & (column < start + len(part))
                    weights[row[here], column[here] - start] = items.weights[part[column[here] - start]]
                    low, high = np.searchsorted(place, part), np.searchsorted(place, part, side="right")
                    term = np.repeat(np.arange(len(part)), high - low)
                    at = np.arange(len(term)) + np.repeat(low - np.cumsum(high - low) + high - low, high - low)
                    impacts[term, text[at]] = impact[at]
                    scores += (weights @ impacts).astype(np.int64)
                best.add(first, names, scores)
        yield pa.record_batch([ids.take(pa.array(best.item)), pa.array(best.name), pa.array(best.score)], ["item_id", "doc_id", "score"])

    return run


class Best:
    """The k highest scores above 0 seen for each item; ties go to the smaller name."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.item, self.name, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))
        # What a document must exceed, or equal with a smaller name, to be among the best.
        self.least, self.last = np.zeros(items, dtype=np.int64), np.full(items, np.iinfo(np.int64).min)

    def add(self, first: int, names: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of a tile, whose rows are the items from ``first`` on."""
        least, last = (x[first : first + len(scores), None] for x in (self.least, self.last))
        item, at = np.nonzero((scores > least) | ((scores == least) & (names < last)))
        if not len(item):
            return
        # The others' rows stay as they are.
        mine = (self.item >= first) & (self.item < first + len(scores))
        rows = np.stack([item + first, names[at], scores[item, at]])
        rows = np.concatenate([rows, np.stack([self.item, self.name, self.score])[:, mine]], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        full = rows[:, rank == self.k - 1]
        self.last[full[0]], self.least[full[0]] = full[1], full[2]
        kept = np.concatenate([np.stack([self.item, self.name, self.score])[:, ~mine], rows[:, rank < self.k]], axis=1)
        self.item, self.name, self.score = kept
