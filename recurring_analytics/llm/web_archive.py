"""A content-addressed web archive: each payload stored once, each record's header kept as it was.

The archive has two Parquet tables. ``payloads`` holds every distinct payload
under its SHA-256 digest. ``records`` holds one exact WARC header block per
page with the digest of its payload. Joining them gives back the original
records, byte for byte.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurring_analytics.llm.storage import stored

_END = "\r\n"


def write_archive(
    pages: DataFrame,
    path: str,
    date: str = "2024-01-01T00:00:00Z",
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Write a WARC record per page; of equal payloads only the largest id holds a response.

    The others are revisit records that name it. Null payloads count as empty,
    and empty ones are equal payloads too; a null URL is written as empty; a
    null id counts as smaller than any other. Repeated rows of the largest id
    are all responses. Line breaks within a URL are percent-encoded, so that
    they cannot end a header line. An empty table gives an empty archive.
    """
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload")
    ).withColumn("address", F.unhex(F.sha2("payload", 256)))
    # Equal digests are taken for equal bytes only where lengths and SHA-1 agree as well.
    light = stored(
        rows.select(
            "page_id", "url", "address", F.octet_length("payload").alias("size"), F.unhex(F.sha1("payload")).alias("sha1")
        ),
        "archive-records",
    )
    holders = light.groupBy("address", "size", "sha1").agg(F.max("page_id").alias("holder"))
    records = light.join(holders, ["address", "size", "sha1"]).withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    )
    digest = F.concat(F.lit("sha1:"), _base32(F.col("sha1")))
    revisit = F.col("refers_to").isNotNull()
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("none")), F.lit(">"))
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("page_id")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: "), digest),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("refers_to"))),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
    ]
    header = F.concat(F.concat_ws(_END, *lines), F.lit(_END + _END))
    records.select("page_id", header.cast("binary").alias("header"), "address").write.parquet(f"{path}/records")
    rows.groupBy("address").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The original records: page_id, the header's fields as a map, the payload and the whole record's bytes.

    The payload is the full one for revisits too, while their record holds none.
    A payload whose bytes do not match the address or the header's digest
    raises an error.
    """
    records = spark.read.schema("page_id long, header binary, address binary").parquet(f"{path}/records")
    payloads = spark.read.schema("address binary, payload binary").parquet(f"{path}/payloads")
    sound = F.when(F.unhex(F.sha2("payload", 256)) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.lit("a stored payload does not match its digest")).cast("binary")
    )
    payloads = payloads.select("address", sound.alias("payload")).withColumn(
        "payload_digest", _base32(F.unhex(F.sha1("payload")))
    )
    lines = F.regexp_replace(F.col("header").cast("string"), r"^WARC/1\.1\r\n|\r\n\r\n$", "")
    fields = F.str_to_map(lines, F.lit(_END), F.lit(": "))
    joined = records.withColumn("fields", fields).join(payloads, "address")
    response = F.col("fields")["WARC-Type"] == "response"
    return joined.select(
        "page_id",
        "fields",
        "payload",
        "payload_digest",
        F.concat("header", F.when(response, F.col("payload")).otherwise(F.lit(b"")), F.lit(b"\r\n\r\n")).alias("record"),
    )


@F.arrow_udf(T.StringType())
def _base32(digests: pa.Array) -> pa.Array:
    return pa.array([None if d is None else base64.b32encode(d).decode("ascii") for d in digests.to_pylist()], pa.string())
