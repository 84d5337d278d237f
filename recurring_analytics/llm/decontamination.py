"""Find documents that repeat passages of benchmark items.

A passage is a window of consecutive item words. A document can only hold a
window if it holds the window's rarest word, so the corpus is counted once for
the words of the benchmark, and every window is looked up by its rarest word alone.
Where a document has that word, the whole window is compared at once, while the
document's words are at hand, so that only true occurrences leave a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurring_analytics.llm.storage import broadcast_if_small, stored
from recurring_analytics.llm.words import words_of

#: Windows broadcast at a time, measured as JSON; more of them take further passes over the documents.
BLOCK_BYTES = 32 << 20


def mark_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    share: float = 0.05,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The documents with what they share with the items.

    Added columns (replacing any of the same name): ``n_words``; ``n_hit``,
    the words inside any occurrence of a window of ``window`` consecutive item
    words (an item with fewer words is one window); ``items``, the sorted ids
    (as strings) of items with an occurring window; and ``contaminated``: some
    word is hit, and at least ``share`` of all. Null or empty text has no
    words. Items without words match nothing; an item with a null id hits words
    but is not listed. Repeated documents are all returned, each marked alike.
    """
    row = F.xxhash64(text_column)
    words = words_of(F.col(text_column))
    windows = stored(_windows(items.select(F.col(item_id_column).cast("string").alias("item"), F.col(item_text_column).alias("text")), window), "windows")
    vocabulary = broadcast_if_small(stored(windows.select(F.explode("words").alias("word")).distinct(), "vocabulary"))
    frequency = docs.select(F.explode(words).alias("word")).join(vocabulary, "word", "left_semi").groupBy("word").count()
    rarest = (
        windows.select("id", "items", "words", F.posexplode("words").alias("at", "word"))
        .join(frequency, "word", "left")
        .withColumn("order", F.row_number().over(Window.partitionBy("id").orderBy("count", "word", "at")))
        # A word that no document holds rules its window out.
        .where("order = 1 and count is not null")
        .select("word", "at", "items", "words")
    )
    keys = stored(rarest, "rarest-words")
    size = keys.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("words"), F.lit(blocks))
    hits = _occurrences(docs.select(row.alias("row"), words.alias("all")), keys.where(block == 0))
    for number in range(1, blocks):
        hits = hits.unionByName(_occurrences(docs.select(row.alias("row"), words.alias("all")), keys.where(block == number)))
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))))
    names = "__row", "__hit", "__items"
    by_row = (
        hits.groupBy("row")
        .agg(F.collect_set(F.struct("start", "length")).alias("places"), F.collect_set("items").alias("items"))
        .select("row", F.size(covered).cast("long").alias("hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    )
    found = broadcast_if_small(stored(by_row, "occurrences"))
    # Words are counted before the join, so that it need not carry texts that nobody asks for.
    counted = docs.withColumn(names[0], row).withColumn("n_words", F.size(words).cast("long"))
    return (
        counted.join(found.toDF(*names), names[0], "left")
        .withColumn("n_hit", F.coalesce(names[1], F.lit(0).cast("long")))
        .withColumn("items", F.coalesce(names[2], F.array().cast("array<string>")))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(share).cast("decimal(9,6)") * F.col("n_words")))
        .drop(*names)
    )


def _occurrences(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Where windows stand: row, first word, number of words and the items. ``keys`` is a block of bounded size."""
    start = F.col("place") - F.col("at")
    return (
        texts.select("row", "all", F.posexplode("all").alias("place", "word"))
        .join(F.broadcast(keys), "word")
        .where(F.when(start >= 0, F.slice("all", start + 1, F.size("words")) == F.col("words")))
        .select("row", start.alias("start"), F.size("words").alias("length"), "items")
    )


def _windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows with the ids of their items."""
    size = F.size("words")
    starts = F.when(size > 0, F.sequence(F.lit(1), F.greatest(size - window + 1, F.lit(1))))
    return (
        items.withColumn("words", words_of(F.col("text")))
        .select("item", "words", F.explode(starts).alias("start"))
        .groupBy(F.slice("words", F.col("start"), window).alias("words"))
        .agg(F.collect_set("item").alias("items"))
        .withColumn("id", F.concat_ws(" ", "words"))
    )
