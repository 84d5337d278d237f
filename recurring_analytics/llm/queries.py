"""The operators applied to the tables of a folder: ``(spark, tables_dir) -> DataFrame``.

Each function reads ``<table>.parquet`` below the folder, runs its operator over
the whole table and returns one row per input row (or per packed piece, or per
search hit), with digests in place of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurring_analytics.llm import (
    decontamination,
    fuzzy_fingerprints,
    hard_negatives,
    lexical_search,
    licenses,
    near_duplicates,
    packing,
    passages,
    personal_data,
    quality,
    token_store,
    vector_search,
    web_archive,
)
from recurring_analytics.sources.warehouse import work_area


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in every document, with the first and last place of a phrase."""
    found = licenses.scan_licenses(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    labels = F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"])))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["start"])).alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, "notices")), ",").alias("labels"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat benchmark passages, and a digest of the items concerned."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = decontamination.mark_contamination(docs, _table(spark, tables_dir, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every document's byte-level ids, then read place, number and checksum back from the store."""
    path = work_area(spark, "token-store")
    docs = _table(spark, tables_dir, "documents")
    token_store.write_tokens(docs, path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_store.read_token_digests(spark, path)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to a web archive and describe the records read back from it."""
    path = work_area(spark, "web-archive")
    web_archive.write_archive(_table(spark, tables_dir, "pages"), path)
    refers_to = F.regexp_extract(F.col("fields")["WARC-Refers-To"], r"(\d+|-\d+)>$", 1)
    return web_archive.read_archive(spark, path).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        F.col("fields")["WARC-Type"].alias("record_type"),
        F.when(F.length(refers_to) > 0, refers_to.cast("long")).alias("refers_to"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids packed into training sequences of at most 2048."""
    docs = _table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, _tokenizer("word_bpe_49k.json"), end_id=1)


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def whole_vectors(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Embeddings in whole steps of 1/256, without those that hold nulls or are not finite."""
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    return _table(spark, tables_dir, "embeddings").where(finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(F.lit(256.0) * x.cast("double"))).alias("vector"),
        *columns,
    )


def hard_negatives_of(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every 100th of the labelled vectors."""
    return hard_negatives.mine_hard_negatives(vectors.where("vec_id % 100 = 0"), vectors)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match every benchmark item best, by their words."""
    return lexical_search.rank_documents(_table(spark, tables_dir, "benchmark"), _table(spark, tables_dir, "documents"))


def documents_by_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint as hexadecimal digits, and its group of near duplicates."""
    groups = fuzzy_fingerprints.fingerprint_groups(_table(spark, tables_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every 50th embedding among all others, in steps of 1/256."""
    vectors = whole_vectors(spark, tables_dir)
    return vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return passages.remove_shared_passages(docs)


def good_documents(labels: DataFrame) -> DataFrame:
    """Labels of good text: of high quality and not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def quality_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weight of every document, and whether it is selected."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit(docs, good_documents(_table(spark, tables_dir, "labels")))
    return quality.weigh(docs, model).select("doc_id", "log_weight", "selected")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the rules' spans, and all spans."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train_tagger(docs))
    text = lambda column: F.array_join(
        F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    number = lambda kind: F.size(F.filter("rules", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(number(kind) for kind in personal_data.KINDS),
        F.sha2(text("rules").cast("binary"), 256).alias("base_sha256"),
        text("spans").alias("spans"),
    )
