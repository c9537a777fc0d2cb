"""A content-addressed web archive that deduplicates payloads by SHA-256.

    payloads/   digest, size, payload: distinct non-empty payloads
    heads/      head, digest: every record's exact headers; written last

Reading joins the two tables to reconstruct every record byte for byte. Writes fail on a hash
collision, and reads fail if a payload is missing or does not match its digest.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    octet_length,
    raise_error,
    sha1,
    sha2,
    unhex,
    when,
)

from pledgecast.llm import warc_records as warc
from pledgecast.operators.joins import LookupTable
from pledgecast.sources import storage
from pledgecast.sources.scratch import materialize, short_lived_results
from pledgecast.sources.tables import write_parquet

# A custom extension field, as permitted by the WARC format.
PAGE_ID_FIELD = "WARC-Page-ID"


def _hash_payload(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new archive.

    The payload is the full UTF-8 HTML, or empty if null. Among pages with identical payloads of at least
    `min_revisit_bytes`, the smallest id becomes a response record and the rest become revisit records. Null
    ids sort last, ties are broken by URL, and duplicate rows produce duplicate records. A null URL becomes
    'about:blank'. Empty input produces an empty archive. `captured_at` defaults to the current time.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    metadata = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("url"),
        length(payload).alias("size"),
        _hash_payload(payload).alias("digest"),
        sha1(payload).alias("sha1"),
    )
    with short_lived_results(pages.sparkSession):
        metadata = materialize(
            metadata.withColumn("id", warc.make_record_id("page_id", "url", "digest")),
            "page-digests",
        )
        originals = (
            metadata.filter(col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(
                expr("min(struct(page_id IS NULL, page_id, url, id)) AS first"),
                count("*").alias("n_pages"),
            )
            .filter("n_pages > 1")
            .selectExpr("digest", "first.id AS first_id", "first.url AS first_url")
        )
        headers = _build_page_headers(
            LookupTable.computed(originals, "digest").join(metadata, "left"),
            captured_at or datetime.now(UTC),
        )
        _store(
            headers,
            pages.select(payload.alias("payload")),
            metadata.filter("size > 0"),
            path,
        )


def archive_records(records: DataFrame, path: str) -> None:
    """Write WARC records of any type from the binary column `record` to a new archive. Nulls are skipped."""
    parts = warc.split_records(records)
    payload = col("payload")
    with short_lived_results(records.sparkSession):
        headers = parts.select(
            "head", when(length(payload) > 0, _hash_payload(payload)).alias("digest")
        )
        headers = materialize(headers, "record-heads")
        _store(
            headers, parts.select(payload), headers.filter("digest IS NOT NULL"), path
        )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the original bytes of every `record` in an archive, in no particular order."""
    headers, payloads = (
        spark.read.parquet(storage.child(path, table))
        for table in ("heads", "payloads")
    )
    lookup_bytes = payloads.agg(
        expr("coalesce(sum(size + 2 * length(digest)), 0)")
    ).first()[0]
    joined = LookupTable(payloads.drop("size"), "digest", lookup_bytes).join(
        headers.filter("digest IS NOT NULL"), "left"
    )
    error_message = concat(
        lit("the archive's payload is missing or damaged: "), F.hex("digest")
    )
    is_valid = _hash_payload(col("payload")) == col("digest")
    payload = when(is_valid, col("payload")).otherwise(raise_error(error_message))
    header_only = headers.filter("digest IS NULL").select(
        warc.assemble_record(col("head"), lit(b""))
    )
    return joined.select(
        warc.assemble_record(col("head"), payload).alias("record")
    ).union(header_only)


def describe_records(records: DataFrame) -> DataFrame:
    """Parse each `record` into `page_id, payload_bytes, payload_digest, record_type, refers_to, url`.

    The size and Base32 SHA-1 are computed from the payload itself. Revisit records take both from the
    referenced record, whose page id is `refers_to`; all three are null if that record is missing.
    """
    parts = warc.split_records(records).select(
        warc.extract_warc_header(col("head")).alias("header"), "payload"
    )
    fields = {
        "id": "WARC-Record-ID",
        "record_type": "WARC-Type",
        "target": "WARC-Refers-To",
        "url": "WARC-Target-URI",
    }
    parsed = parts.select(
        warc.extract_header_field(col("header"), PAGE_ID_FIELD)
        .try_cast("long")
        .alias("page_id"),
        *(
            warc.extract_header_field(col("header"), name).alias(column)
            for column, name in fields.items()
        ),
        length("payload").cast("long").alias("size"),
        sha1("payload").alias("sha1"),
    )
    parsed = materialize(parsed, "record-fields")
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = parsed.filter(is_revisit).drop("size", "sha1")
    non_revisits = parsed.filter(~is_revisit)
    originals = non_revisits.selectExpr(
        "id AS target", "page_id AS refers_to", "size", "sha1"
    ).dropDuplicates(["target"])
    originals = LookupTable.computed(
        revisits.select("target").distinct(), "target"
    ).join(originals, "left_semi")
    resolved = LookupTable.computed(originals, "target").join(revisits, "left")
    return resolved.unionByName(non_revisits, allowMissingColumns=True).select(
        "page_id",
        col("size").alias("payload_bytes"),
        warc.sha1_to_base32(col("sha1")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def _build_page_headers(metadata: DataFrame, captured_at: datetime) -> DataFrame:
    is_revisit = coalesce(col("id") != col("first_id"), lit(False))
    stored_size = when(is_revisit, 0).otherwise(col("size"))
    http_header = warc.header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    timestamp = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("id"),
        "WARC-Date": timestamp,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), warc.sha1_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, warc.REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("first_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("first_url")),
        "WARC-Refers-To-Date": when(is_revisit, timestamp),
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": octet_length(http_header) + stored_size,
    }
    header_bytes = concat(warc.header("WARC/1.1", fields), http_header).cast("binary")
    return metadata.select(
        header_bytes.alias("head"), when(stored_size > 0, col("digest")).alias("digest")
    )


def _store(
    headers: DataFrame, payloads: DataFrame, digests: DataFrame, path: str
) -> None:
    """Write an archive. `digests` must have one row per non-empty payload in `payloads`."""
    if storage.exists(headers.sparkSession, path):
        raise FileExistsError(path)
    digest_counts = materialize(digests.groupBy("digest").count(), "payload-uses")
    duplicates = LookupTable.stored(
        digest_counts.filter("count > 1").select("digest"), "digest"
    )
    payload = col("payload")
    with_digest = payloads.filter(length(payload) > 0).select(
        _hash_payload(payload).alias("digest"), payload
    )
    if duplicates.is_broadcast:
        # Payloads that occur only once are written without a shuffle.
        deduplicated = duplicates.join(with_digest, "left_anti").union(
            duplicates.join(with_digest, "left_semi").distinct()
        )
    else:
        deduplicated = with_digest.distinct()
    with_size = deduplicated.select(
        "digest", length(payload).cast("long").alias("size"), payload
    )
    # Payloads were deduplicated by content, so two rows with the same digest indicate a hash collision.
    if (
        write_parquet(
            with_size, storage.child(path, "payloads"), compression="zstd"
        ).count()
        != digest_counts.count()
    ):
        raise ValueError(
            "different payloads share a digest, or the input changed while it was archived"
        )
    write_parquet(headers, storage.child(path, "heads"), compression="zstd")
