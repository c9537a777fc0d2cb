"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate, mix sources and write token files.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory with the auxiliary tables, and
processes the full output of the previous stage. All but the last preserve the input schema, including extra
columns, and empty input produces empty output. Texts are never truncated.

`run` keeps its outputs until the application ends. `build` writes durable outputs and is resumable:

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR [--tokenizer FILE]
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pledgecast.llm.build_folder import BuildFolder
from pledgecast.llm.decontamination import drop_contaminated
from pledgecast.llm.mixing import plan_mix
from pledgecast.llm.near_duplicates import drop_near_duplicates
from pledgecast.llm.queries import (
    load,
    get_local_tokenizer_uri,
    tokenise_and_read_back,
    fit_toxicity_model,
)
from pledgecast.llm.token_files import write_token_files
from pledgecast.session import build_session
from pledgecast.sources.scratch import materialize
from pledgecast.sources.tables import table_path

INPUT_TABLES = ("documents", "labels", "benchmark")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents in `sf_dir` and drop rows that score 0.3 or higher.

    Each row is scored on its text alone, including duplicates and rows with a null id. Null text is treated as empty.
    """
    return fit_toxicity_model(load(spark, sf_dir, "documents"), sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, and one copy of any duplicate rows.

    Null ids sort last. Null and blank texts are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item, regardless of its id. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows so that the word counts per source (nulls last) follow the ratio 1, 2, 3, 1, ...

    A row appears up to three times, keeps its id and is never truncated. A source can therefore miss its
    target by up to half a document, or by more if its first document, which is always kept, exceeds twice
    that target. Rows without words are dropped. Duplicates and rows with a null id are counted individually.
    """
    return plan_mix(docs).apply(docs, whole_texts=True)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to token files ordered by id (nulls first), then read them back and summarise each.

    Null or empty text encodes to just the end-of-text token. Copies of a document are written consecutively.
    """
    return tokenise_and_read_back(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the `STAGES` to the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    tokenizer_file: str | None = None,
) -> dict[str, int]:
    """Like `run`, but write each stage to its own directory under `output_dir`; the last holds the token files.

    A rerun resumes after the last completed stage, and fails if an input has changed.
    Returns the document counts for the input and after each stage that precedes encoding.
    """
    tokenizer_file = tokenizer_file or get_local_tokenizer_uri()
    inputs = {name: table_path(data_dir, name) for name in INPUT_TABLES} | {
        "tokenizer": tokenizer_file
    }
    build_folder = BuildFolder.open(spark, output_dir, inputs)

    *selection_stages, (encoding_stage_name, _) = STAGES
    docs = load(spark, data_dir, "documents")
    doc_counts = {"documents": docs.count()}
    for name, stage in selection_stages:
        docs = build_folder.table(name, partial(stage, spark, docs, data_dir))
        doc_counts[name] = docs.count()
    build_folder.files(
        encoding_stage_name,
        partial(write_token_files, docs, tokenizer_file=tokenizer_file),
    )
    return doc_counts


def main() -> None:
    """Run `build` from the command line."""
    parser = ArgumentParser(
        description="Turn a raw corpus into token files, going on where an earlier run stopped."
    )
    parser.add_argument(
        "data_dir", help=f"a folder with the Parquet tables {', '.join(INPUT_TABLES)}"
    )
    parser.add_argument(
        "output_dir", help="a new folder, or that of an unfinished build"
    )
    parser.add_argument(
        "--tokenizer",
        help="a tokenizers JSON file; by default the byte-level BPE in TOKENIZER_DIR",
    )
    args = parser.parse_args()
    with build_session() as spark:
        for name, count in build(
            spark, args.data_dir, args.output_dir, args.tokenizer
        ).items():
            print(f"{name:<16}{count:>16,}")


if __name__ == "__main__":
    main()
