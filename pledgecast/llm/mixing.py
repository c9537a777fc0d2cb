"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame functions.

Tokens are words delimited by ASCII whitespace. Each source's target is split into fixed-size token blocks
plus a final block for the remainder, so a source smaller than one block still gets its share.
A source with target `t` has quotients `t/1, t/3, t/5, ...` for its successive blocks. Shards are filled
in descending quotient order, so every shard gets integer quotas, and any prefix of the shards is itself
a Sainte-Laguë apportionment in which no source gets more blocks than its target requires.

Blocks are selected after allocation. Each source's documents form a seeded, randomly ordered stream that
restarts when exhausted, and the quotas consume its blocks in order. No document is repeated until its
source has completed an epoch, and the end of the mix truncates at most one document per source.

Documents and quotients are ranked with range partitioning, so a large source is spread over many tasks.
Only the weights and targets, one row per source, are computed in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    row_number,
    sequence,
    split,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.window import WindowSpec

from pledgecast.llm.rows import apply_decisions, row_key
from pledgecast.operators.joins import LookupTable
from pledgecast.operators.ordering import with_running_totals, with_rank
from pledgecast.sources.scratch import checkpoint, materialize
from pledgecast.sources.tables import create_small_dataframe

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
MAX_BLOCK_TOKENS = 512
BLOCKS_PER_SOURCE = 1_024
_QUOTIENTS_PER_ROW = 4_096


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    `weights` is either a mapping from source name to weight, which excludes unlisted sources, or a sequence
    assigned cyclically to the sources in code point order, nulls last. The total token budget is `budget`
    times the corpus size. Each source is capped at `max_epochs` times its size, and the excess is
    redistributed by weight. `block_tokens` defaults to `MAX_BLOCK_TOKENS`, reduced if an average source would
    otherwise get fewer than `BLOCKS_PER_SOURCE` blocks. Regardless of block size, each source gets its target
    rounded to whole tokens, and at least one token if the target is positive.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    budget: float = 1.0
    max_epochs: int = 3
    block_tokens: int | None = None
    blocks_per_shard: int = 4_096
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < float("inf") for value in [*weights, self.budget]
        ):
            raise ValueError(
                "weights and budget must be given, finite and not negative"
            )
        if (
            min(
                self.max_epochs,
                self.blocks_per_shard,
                1 if self.block_tokens is None else self.block_tokens,
            )
            < 1
        ):
            raise ValueError(
                "max_epochs, block_tokens and blocks_per_shard must be at least 1"
            )


@dataclass(frozen=True)
class MixPlan:
    """The source targets, shard quotas and selected token spans of a data mix.

    sources  `source_no, source, source_size, weight, target, stream_end`; `stream_end` is the target in whole tokens
    quotas   `shard, source_no, first_block, blocks`; a source's last block ends at its `stream_end`
    rows     `row_key, repeat, n_rows, doc_id, size, source_no`, one per input row
    spans    `row_key, repeat, n_rows, doc_id, size, source_no, epoch, start, shard, first_token, tokens`:
             the token spans assigned to each shard; `start` is the document's offset in its stream
    """

    block_tokens: int
    sources: DataFrame
    quotas: DataFrame
    rows: DataFrame
    spans: DataFrame

    def report(self) -> DataFrame:
        """Return `doc_id, size, source_size, target, taken, source` per input row; `taken` includes repeats."""
        token_counts = self.spans.groupBy("row_key", "repeat").agg(
            F.sum("tokens").alias("taken")
        )
        rows = (
            LookupTable.stored(self.sources, "source_no")
            .join(self.rows)
            .join(token_counts, ["row_key", "repeat"], "left")
        )
        return rows.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def apply(self, documents: DataFrame, whole_texts: bool = False) -> DataFrame:
        """Return the selected `documents` with all their columns, one row per occurrence in the mix.

        A partially selected text is truncated after its last selected word, and `n_chars` is updated if present.
        With `whole_texts`, it is instead kept in full if at least half is selected and dropped otherwise, which
        keeps its source closest to the target. Each source's first text is always kept, so no source is lost.
        """
        copies = self.spans.groupBy("row_key", "repeat", "start", "n_rows", "size").agg(
            F.sum("tokens").alias("tokens")
        )
        if whole_texts:
            copies = copies.filter("2 * tokens >= size OR start = 0").withColumn(
                "tokens", col("size")
            )
        copies = materialize(
            copies.selectExpr("row_key", "n_rows", "int(nullif(tokens, size)) AS cut"),
            "mix-copies",
        )
        selected = apply_decisions(documents, row_key("doc_id", "source"), copies)
        text = array_join(
            F.slice(split("row.text", _WORD_END_PATTERN), 1, col("cut")), ""
        )
        truncated = col("row").withField("text", text)
        if "n_chars" in documents.columns:
            truncated = truncated.withField(
                "n_chars", length(text).cast(documents.schema["n_chars"].dataType)
            )
        return selected.select(
            when(isnull("cut"), col("row")).otherwise(truncated).alias("row")
        ).select("row.*")


def plan_mix(documents: DataFrame, config: MixConfig = MixConfig()) -> MixPlan:
    """Plan a mix of `documents` (`doc_id`, `text`, `source`). Texts are read once and never shuffled.

    Null or blank texts have size 0 and are never selected; long texts span multiple blocks. A null source
    is treated like any other. Every row counts, including duplicates and rows with a null id. Quotient ties
    go to the earlier source. Empty input gives an empty mix. The plan depends only on the rows and
    `config`, not on partitioning.
    """
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    doc_sizes = documents.select(
        row_key("doc_id", "source"), col("doc_id").cast("long"), "source", size
    )
    doc_sizes = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("n_rows")), "sizes"
    )

    sources = doc_sizes.groupBy("source").agg(expr("sum(size * n_rows) AS source_size"))
    limit = config.max_epochs * col("source_size")
    budget = config.budget * F.sum("source_size").over(_global_window())
    sources = _with_targets(
        _with_weights(sources, config.weights), col("weight"), limit, budget
    )
    sources = checkpoint(
        sources.selectExpr(
            "*", "if(target > 0, greatest(bigint(round(target)), 1), 0) AS stream_end"
        )
    )
    n_sources, total_tokens = sources.selectExpr(
        "count_if(target > 0)", "coalesce(bigint(round(sum(target))), 0)"
    ).first()
    block_tokens = config.block_tokens or min(
        MAX_BLOCK_TOKENS, max(1, total_tokens // max(1, n_sources * BLOCKS_PER_SOURCE))
    )

    source_votes = sources.selectExpr(
        "source_no",
        "target AS votes",
        f"(stream_end + {block_tokens - 1}) DIV {block_tokens} AS capacity",
    )
    (n_blocks,) = source_votes.selectExpr("coalesce(sum(capacity), 0)").first()
    quotas = checkpoint(
        allocate_sainte_lague(source_votes, n_blocks, config.blocks_per_shard)
    )

    join_key = to_json(struct("source")).alias("name")
    with_source_no = LookupTable.stored(
        sources.select(join_key, "source_no"), "name"
    ).join(doc_sizes.select("*", join_key))
    rows = with_source_no.selectExpr(
        "row_key",
        "explode(sequence(1, n_rows)) AS repeat",
        "n_rows",
        "doc_id",
        "size",
        "source_no",
    )
    return MixPlan(
        block_tokens,
        sources,
        quotas,
        rows,
        _select_blocks(rows, sources, quotas, block_tokens, config),
    )


def allocate_sainte_lague(
    sources: DataFrame, n_blocks: int, blocks_per_shard: int
) -> DataFrame:
    """Allocate blocks to `sources` (`source_no`, `votes`, `capacity`) by highest quotient.

    Returns `shard, source_no, first_block, blocks`. No source gets more blocks than its capacity.
    """
    shares = _with_targets(
        sources.filter("votes > 0"), col("votes"), col("capacity"), lit(n_blocks)
    )
    # A source gets at most its exact share plus one block for each other source that is rounded down.
    max_blocks = ceil("target") + count("*").over(_global_window())
    capped = shares.withColumn("n_bids", least(max_blocks, "capacity")).filter(
        "n_bids > 0"
    )
    # Explode in two steps with a repartition in between, to generate a large source's quotients in parallel.
    chunks = capped.withColumn(
        "first", expr(f"explode(sequence(0, n_bids - 1, {_QUOTIENTS_PER_ROW}))")
    )
    shuffle_partitions = int(
        sources.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    quotients = chunks.repartition(
        min(shuffle_partitions, n_blocks // _QUOTIENTS_PER_ROW + 1)
    ).selectExpr(
        "source_no",
        "votes",
        f"explode(sequence(first, least(first + {_QUOTIENTS_PER_ROW}, n_bids) - 1)) AS block",
    )
    quotients = quotients.selectExpr(
        "source_no", "block", "votes / (2 * block + 1) AS quotient"
    )
    allocated = with_rank(
        quotients, [], [desc("quotient"), "source_no", "block"]
    ).filter(col("rank") < n_blocks)
    return allocated.groupBy(
        expr(f"rank DIV {blocks_per_shard} AS shard"), "source_no"
    ).agg(F.min("block").alias("first_block"), count("*").alias("blocks"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    numbered = sources.withColumn(
        "source_no", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )
    if not isinstance(weights, Mapping):
        return numbered.withColumn(
            "weight", lit(list(map(float, weights)))[col("source_no") % len(weights)]
        )
    schema = StructType().add("name", "string").add("weight", "double")
    weight_lookup = create_small_dataframe(
        sources.sparkSession, weights.items(), schema
    )
    return (
        numbered.join(weight_lookup, expr("source <=> name"), "left")
        .drop("name")
        .fillna({"weight": 0.0})
    )


def _global_window() -> WindowSpec:
    """Return an unpartitioned window, intended for tables with one row per source."""
    return Window.partitionBy()


def _with_targets(
    sources: DataFrame, weight: Column, limit: Column, budget: Column
) -> DataFrame:
    """Add `target` by splitting the budget by weight and redistributing any excess over a source's limit.

    Uses water-filling: sources saturate in order of limit / weight. Each row assumes all earlier sources
    are saturated and computes the remaining budget per unit of weight; the highest such level is correct.
    """
    saturation_window = Window.orderBy(
        try_divide(limit, weight).asc_nulls_last(), "source_no"
    )
    used_budget = F.sum(limit).over(saturation_window) - limit
    remaining_weight = (
        F.sum(weight).over(_global_window())
        - F.sum(weight).over(saturation_window)
        + weight
    )
    with_level = sources.withColumn(
        "level",
        when(weight > 0, (budget - used_budget) / remaining_weight).otherwise(0.0),
    )
    return with_level.select(
        *sources.columns,
        least(limit, weight * F.max("level").over(_global_window())).alias("target"),
    )


def _select_blocks(
    rows: DataFrame,
    sources: DataFrame,
    quotas: DataFrame,
    block_tokens: int,
    config: MixConfig,
) -> DataFrame:
    """Return the document token spans covered by the blocks allocated from each source's seeded stream."""

    def explode_block_range(first: str, last: str) -> Column:
        return expr(f"explode(sequence({first}, {last})) AS block")

    with_sort_key = rows.filter("size > 0").withColumn(
        "draw", xxhash64(lit(config.seed), "row_key", "repeat")
    )
    streams = with_running_totals(
        with_sort_key, ["source_no"], ["draw", "row_key", "repeat"], ["size"]
    )
    stream_ends = sources.select("source_no", "stream_end")
    epoch_spans = (
        LookupTable.stored(stream_ends, "source_no")
        .join(streams)
        .withColumn("epoch", explode(sequence(lit(0), lit(config.max_epochs - 1))))
        .withColumn("start", expr("epoch * total_size + running_size - size"))
        .filter("start < stream_end")
        .withColumn("stop", expr("least(start + size, stream_end)"))
    )
    doc_blocks = epoch_spans.select(
        "*",
        explode_block_range(
            f"start DIV {block_tokens}", f"(stop - 1) DIV {block_tokens}"
        ),
    )
    shard_blocks = quotas.select(
        "source_no",
        "shard",
        explode_block_range("first_block", "first_block + blocks - 1"),
    )
    first_token = expr(f"greatest(block * {block_tokens} - start, 0)")
    end_token = expr(f"least((block + 1) * {block_tokens}, stop) - start")
    return (
        doc_blocks.join(shard_blocks.hint("merge"), ["source_no", "block"])
        .groupBy(*rows.columns, "epoch", "start", "shard")
        .agg(
            F.min(first_token).alias("first_token"),
            F.sum(end_token - first_token).alias("tokens"),
        )
    )
