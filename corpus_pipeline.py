"""Prepare a document corpus for training: select, clean, deduplicate, decontaminate and pack.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and
returns a DataFrame; ``run`` writes each step's result as Parquet and hands it
to the next. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurring_analytics.llm import decontamination, near_duplicates, packing, passages, quality
from recurring_analytics.llm.queries import good_documents
from recurring_analytics.llm.storage import stored


def _with_plain_names(docs: DataFrame, change) -> DataFrame:
    """Apply ``change`` while all columns but doc_id and text have names that no operator uses."""
    plain = {c: c if c in ("doc_id", "text") else f"__column_{i}" for i, c in enumerate(docs.columns)}
    changed = change(docs.withColumnsRenamed(plain))
    return changed.select(*(F.col(new).alias(old) for old, new in plain.items()))


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that resemble those labelled as good and not toxic."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    model = quality.fit(docs, good_documents(labels))
    return _with_plain_names(docs, lambda rows: quality.weigh(rows, model).where("selected"))


def remove_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document that had nothing else goes."""

    def cut(rows: DataFrame) -> DataFrame:
        kept = passages.remove_shared_passages(rows).where("removed_words = 0 or length(trim(text)) > 0")
        if "n_chars" not in docs.columns:
            return kept
        n_chars = rows.columns[docs.columns.index("n_chars")]
        return kept.withColumn(n_chars, F.when(F.col("removed_words") > 0, F.length("text")).otherwise(F.col(n_chars)))

    return _with_plain_names(docs, cut)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id.

    Rows with the same id but different texts are judged one by one.
    """
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates.near_duplicate_groups(rows, "__row").select("__row", "component_id").distinct()
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "__row")
    kept = rows.select("__row", "doc_id").join(groups, "__row").groupBy("component_id").agg(F.min(place).alias("first"))
    kept = kept.select("first.__row")
    return rows.join(kept, "__row", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return _with_plain_names(docs, lambda rows: decontamination.mark_contamination(rows, items).where("not contaminated"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents' ids into training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, end_id=1)


STAGES = [
    ("quality", select_quality),
    ("passages", remove_passages),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
