"""Predefined queries that run each corpus operator on a data directory.

Each query takes `(spark, data_dir)`, where the directory contains `<table>.parquet` for each of `TABLES`.
Files written by a query remain in the shared scratch directory until the application exits. Where a query
can be expressed in SQL, `<QUERY>_SQL` holds the DuckDB equivalent, and the tests compare the results.
"""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from pledgecast.llm.chat import format_conversations
from pledgecast.llm.content_archive import archive_pages, describe_records, read_archive
from pledgecast.llm.decontamination import find_contamination
from pledgecast.llm.mixing import plan_mix
from pledgecast.llm.near_duplicates import find_near_duplicates
from pledgecast.llm.neighbours import PartitionIndex
from pledgecast.llm.pseudonyms import pseudonymise
from pledgecast.llm.token_files import read_token_files, write_token_files
from pledgecast.llm.toxicity import ToxicityModel, train_toxicity
from pledgecast.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from pledgecast.sources.scratch import scratch_path
from pledgecast.sources.tables import table_path

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings", "conversations")

PSEUDONYM_KEY_SETTING = "spark.pledgecast.pseudonymSecret"
TRIAL_KEY = "a public key, for trial runs only"
TOKENIZER_FILE = "byte_bpe_50k.json"
# Each rule is (verdict, host, path).
URL_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]
QUERY_EVERY, NEIGHBOURS = 20, 20

log = logging.getLogger(__name__)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the `TABLES` from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout split, whose labels are excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `documents` using the labels in `data_dir`, excluding the holdout split."""
    return train_toxicity(
        documents,
        load(documents.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def get_local_tokenizer_uri(tokenizer_dir: str | None = None) -> str:
    """Return the URI of `TOKENIZER_FILE` in a local directory, which defaults to `$TOKENIZER_DIR`."""
    return f"file:{Path(tokenizer_dir or os.environ['TOKENIZER_DIR'], TOKENIZER_FILE).absolute()}"


def tokenise_and_read_back(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files with the local tokenizer, then decode them and return per-document metadata."""
    path = scratch_path(documents.sparkSession, "tokens")
    write_token_files(documents, path, get_local_tokenizer_uri(tokenizer_dir))
    return read_token_files(documents.sparkSession, path, with_ids=False)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document using the key from the `PSEUDONYM_KEY_SETTING` session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms",
            PSEUDONYM_KEY_SETTING,
        )
    return pseudonymise(load(spark, data_dir, "documents"), key.encode())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    return plan_mix(load(spark, data_dir, "documents")).report()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to a content-addressed archive and describe each reconstructed WARC record."""
    path = scratch_path(spark, "archive")
    archive_pages(load(spark, data_dir, "pages"), path)
    return describe_records(read_archive(spark, path)).drop("url")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(digits, 1 + place // 8 * 10, 10))::BIGINT >> (35 - place % 8 * 5)) & 31)
           ] FOR place IN range(32)
       ], '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM payloads
"""


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = load(spark, data_dir, "embeddings")
    return PartitionIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(load(spark, data_dir, "documents"))


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[place:place + 4], ' ')
        FOR place IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM split
), uses AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM uses a JOIN uses b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Use the `held_out` rows to evaluate the model on unseen text."""
    documents = load(spark, data_dir, "documents")
    scores = fit_toxicity_model(documents, data_dir).score(documents)
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the assistant spans that contribute to the loss."""
    return format_conversations(load(spark, data_dir, "conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and the rule in `URL_RULES` that applied. Unmatched pages are allowed."""
    return classify_urls(
        load(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


URL_VERDICTS_SQL = f"""
WITH rules(verdict, rule_host, rule_path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, size and checksum in the corpus's Huffman-coded token files."""
    return tokenise_and_read_back(load(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different slot values."""
    return find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
