"""Near-duplicate detection using MinHash LSH with tensored banding, verified on the full shingle sets.

1. Collapse documents with identical shingle sets into one node.
2. Bucket nodes by hash table key. Keys can only match if both halves do, so only shared half keys
   are paired, and a document that shares none generates no table keys.
3. Compare each node with a few of its buckets' pivots (first members). This connects a duplicate
   cluster of any size with a linear number of comparisons.
4. Buckets that still span multiple components may contain more edges. Prefix filtering
   (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008) finds them all.

No step enumerates all pairs within a bucket, and no bucket is truncated.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from pledgecast.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    matrix_to_list_array,
    split_batches,
    whole_text,
)
from pledgecast.llm.components import connected_components
from pledgecast.llm.minhash import TensoredBanding
from pledgecast.llm.rows import apply_decisions, row_key
from pledgecast.operators.joins import LookupTable, salted_join
from pledgecast.sources.scratch import materialize, materialize_result

# Aggregate: the row with the smallest id, nulls last.
_FIRST_ROW_EXPR = "min(struct(doc_id IS NULL, doc_id, row_key)) AS first"
# Aggregate: whether the group spans multiple components.
_SPANS_COMPONENTS_EXPR = "min(component) < max(component) AS spans"
_BITMAP_WORDS = 8


def find_near_duplicates(
    documents: DataFrame, banding: TensoredBanding = TensoredBanding()
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, kept` for every row of `documents` (`doc_id`, `text`).

    Texts are split on ASCII whitespace, with A-Z lowercased. Each text is represented by its distinct
    shingles, or by its whole word sequence if shorter than one shingle; long texts are not truncated. Two
    texts are connected if their Jaccard similarity meets the threshold. `component_id` is the smallest id in
    the connected component, and `kept` is true if it equals the row's own id.

    Null or blank texts have no shingles and no edges. Duplicate rows and rows that share an id are each
    evaluated on their own text. Null ids sort last, so `component_id` is null only if all ids in the
    component are null. Empty input gives an empty result.
    """

    def compute() -> DataFrame:
        labelled = _assign_components(documents, banding)
        return labelled.selectExpr(
            "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
        )

    return materialize_result(documents.sparkSession, compute, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, banding: TensoredBanding = TensoredBanding()
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` component, preserving all columns.

    Ties are broken by a hash of the text. Rows with the same id and text are deduplicated to one.
    """

    def compute() -> DataFrame:
        representatives = _assign_components(documents, banding).filter(
            "row_key = first_key"
        )
        return representatives.groupBy("row_key").agg(count("*").alias("n_rows"))

    retained_keys = materialize_result(documents.sparkSession, compute, "originals")
    return apply_decisions(documents, row_key(), retained_keys).select("row.*")


def _assign_components(documents: DataFrame, banding: TensoredBanding) -> DataFrame:
    """Label each row with the id and row key of its component's representative."""
    texts = documents.select(col("doc_id").cast("long"), row_key(), whole_text())
    signatures = materialize(_compute_signatures(texts, banding), "signatures")
    nodes = materialize(_deduplicate_shingle_sets(signatures), "sets")
    components = _find_node_components(nodes, texts, banding)

    members = components.join(nodes, "left").filter(
        "component IS NOT NULL OR n_rows > 1"
    )
    members = members.withColumn("component", coalesce("component", "node"))
    representatives = members.groupBy("component").agg(expr(_FIRST_ROW_EXPR))
    representatives = representatives.selectExpr(
        "component", "first.doc_id AS first_id", "first.row_key AS first_key"
    )
    labels = (
        LookupTable.computed(representatives, "component")
        .join(members.select("component", "digest"))
        .drop("component")
    )
    labelled = LookupTable.computed(labels, "digest").join(
        signatures.drop("halves"), "left"
    )
    return labelled.withColumns(
        {
            "component_id": coalesce("first_id", "doc_id"),
            "first_key": coalesce("first_key", "row_key"),
        }
    )


def _find_node_components(
    nodes: DataFrame, texts: DataFrame, banding: TensoredBanding
) -> LookupTable:
    """Return the `component` of every `node` with at least one edge."""
    buckets = materialize(_build_lsh_buckets(nodes, banding), "buckets")
    candidates = nodes.select("node", "row_key", "n_rows").join(
        buckets.select("node").distinct(), "node", "left_semi"
    )
    shingle_sets = _compute_shingle_sets(
        LookupTable.computed(candidates, "row_key").join(texts), banding
    )

    initial_edges = _verify_pairs(
        _select_candidate_pairs(buckets, banding.first_partners),
        shingle_sets,
        banding.min_percent,
    )
    components = LookupTable.computed(connected_components(initial_edges), "node")
    unresolved = _find_unresolved_nodes(buckets, components)
    if unresolved.is_empty:
        return components
    extra_edges = _verify_pairs(
        _find_cross_component_pairs(unresolved.join(shingle_sets), banding.min_percent),
        shingle_sets,
        banding.min_percent,
    )
    return LookupTable.computed(
        connected_components(components.table.union(extra_edges)), "node"
    )


def _compute_signatures(texts: DataFrame, banding: TensoredBanding) -> DataFrame:
    def hash_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            shingles, offsets = banding.shingle_sets(batch["text"])
            digests = [
                xxhash.xxh3_128_digest(shingles[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "n_shingles": np.diff(offsets),
                    "digest": pa.array(digests, pa.binary()),
                    "halves": matrix_to_list_array(
                        banding.half_keys(shingles, offsets)
                    ),
                }
            )

    return map_batches(
        texts,
        hash_batches,
        "doc_id long, row_key string, n_shingles long, digest binary, halves array<long>",
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Assign a `node` id to each distinct non-empty shingle set. Ids are stable only once materialized."""
    by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
    deduplicated = by_digest.agg(
        expr(_FIRST_ROW_EXPR),
        count("*").alias("n_rows"),
        first("halves").alias("halves"),
    )
    node = monotonically_increasing_id().alias("node")
    return deduplicated.select(
        node, "digest", "first.doc_id", "first.row_key", "n_rows", "halves"
    )


def _build_lsh_buckets(nodes: DataFrame, banding: TensoredBanding) -> DataFrame:
    """Return `bucket, node, pivot, size` per member of each multi-node bucket; `pivot` is its smallest node."""
    halves = nodes.select("node", posexplode("halves").alias("place", "half"))
    shared_halves = LookupTable.computed(
        halves.groupBy("half").count().filter("count > 1").select("half"), "half"
    )
    is_left = col("place") < banding.halves_per_side
    halves_by_node = (
        shared_halves.join(halves, "left_semi")
        .groupBy("node")
        .agg(
            collect_list(when(is_left, col("half"))).alias("lefts"),
            collect_list(when(~is_left, col("half"))).alias("rights"),
        )
    )
    # Each row explodes into hundreds, so repartition to use every core even for a few megabytes of input.
    shuffle_partitions = int(
        nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = materialize(halves_by_node, "shared-halves").repartition(
        shuffle_partitions
    )
    members = repartitioned.select("node", "rights", explode("lefts").alias("left"))
    members = members.select("node", "left", explode("rights").alias("right"))
    members = members.select(xxhash64("left", "right").alias("bucket"), "node")
    pivots = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
    )
    return salted_join(members, materialize(pivots, "pivots"), "bucket")


def _compute_shingle_sets(candidates: DataFrame, banding: TensoredBanding) -> DataFrame:
    """Materialize `shingles` with one row per `node`, even if its representative row is duplicated."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            shingles, offsets = banding.shingle_sets(batch["text"])
            yield batch.drop_columns("text").append_column(
                "shingles", to_list_array(shingles.view(np.int64), offsets)
            )

    texts = candidates.select("node", "n_rows", "text")
    shingle_sets = materialize(
        map_batches(
            texts, shingle_batches, "node long, n_rows long, shingles array<long>"
        ),
        "shingles",
    )
    deduplicated = materialize(
        shingle_sets.filter("n_rows > 1").dropDuplicates(["node"]), "copied-shingles"
    )
    return shingle_sets.filter("n_rows = 1").union(deduplicated).drop("n_rows")


def _select_candidate_pairs(buckets: DataFrame, n_pivots: int) -> DataFrame:
    """Pair each node with its `n_pivots` most frequent pivots and with the pivots of its two-node buckets."""
    collisions = buckets.filter("node != pivot").groupBy("node", "pivot")
    collisions = collisions.agg(
        count("*").alias("n_tables"), expr("any(size = 2) AS alone")
    )
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("n_tables"), "pivot")
    )
    return (
        collisions.withColumn("place", rank)
        .filter(f"alone OR place <= {n_pivots}")
        .select("node", "pivot")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Keep pairs whose exact Jaccard similarity meets the threshold. AQE handles skew from high-degree nodes."""
    pairs = LookupTable.computed(pairs.toDF("one", "other"), "one")
    right_nodes = LookupTable.stored(pairs.table.select("other"), "other")
    right_sets = shingle_sets.toDF("other", "others")
    if right_nodes.is_broadcast:
        right_sets = right_nodes.join(right_sets, "left_semi")
    joined = pairs.join(shingle_sets.toDF("one", "ones")).join(
        right_sets.hint("merge"), "other"
    )
    overlap = F.size(array_intersect("ones", "others")).cast("long")
    total_size = F.size("ones").cast("long") + F.size("others")
    return joined.filter(
        (100 + min_percent) * overlap >= min_percent * total_size
    ).select("one", "other")


def _find_unresolved_nodes(buckets: DataFrame, components: LookupTable) -> LookupTable:
    """Return `node, component, weight` for nodes in buckets that span multiple components.

    `weight` is the number of unresolved nodes in the component. Two-node buckets are skipped because their
    pair has already been compared. Near duplicates collide in hundreds of buckets but share few pivots, so
    buckets are grouped by pivot. This can only add nodes, and prefix filtering is exact on any set of nodes.
    """
    members = materialize(
        buckets.filter("size > 2").select("node", "pivot").distinct(), "members"
    )
    members = components.join(members, "left").withColumn(
        "component", coalesce("component", "node")
    )
    spanning_pivots = (
        members.groupBy("pivot").agg(expr(_SPANS_COMPONENTS_EXPR)).filter("spans")
    )
    nodes = LookupTable.computed(spanning_pivots.select("pivot"), "pivot").join(
        members, "left_semi"
    )
    nodes = materialize(nodes.select("node", "component").distinct(), "unsettled")
    weights = LookupTable.computed(
        nodes.groupBy("component").agg(count("*").alias("weight")), "component"
    )
    return LookupTable.computed(weights.join(nodes), "node")


def _find_cross_component_pairs(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return all pairs of nodes from different components that could meet the similarity threshold.

    Such pairs can only share shingles that occur in multiple components. With those sorted by ascending
    frequency, a pair's overlap is bounded by either set's suffix length (`remains`) at their first shared
    shingle. Only each set's rarest shingles are therefore used as join keys, and boilerplate shared by
    many otherwise different documents yields no pairs.

    Clusters of edited copies produce many pairs just below the threshold. These are pruned in the join with
    parity bitmaps, whose Hamming distance is a lower bound on the size of the sets' symmetric difference.
    """
    prefixes = materialize(
        _explode_prefix_shingles(shingle_sets, min_percent), "prefixes"
    )
    # Nodes in a shingle's largest component join only to other components, avoiding pairs within it.
    smaller = prefixes.filter(
        f"{100 + min_percent} * remains >= {2 * min_percent} * size"
    )
    larger = prefixes.withColumn(
        "in_main", expr("explode(if(in_main, array(false), array(false, true)))")
    )
    hamming_distance = " + ".join(
        f"bit_count(a.bitmap[{word}] ^ b.bitmap[{word}])"
        for word in range(_BITMAP_WORDS)
    )
    max_overlap = f"least(a.remains, b.remains, (a.n_spanning + b.n_spanning - ({hamming_distance})) DIV 2)"
    return (
        smaller.alias("a")
        .join(larger.alias("b").hint("merge"), ["shingle", "in_main"])
        .filter(
            "a.component != b.component AND (a.size < b.size OR a.size = b.size AND a.node < b.node)"
        )
        .filter(
            f"{100 + min_percent} * {max_overlap} >= {min_percent} * (a.size + b.size)"
        )
        .selectExpr("a.node AS one", "b.node AS other")
        .distinct()
    )


def _explode_prefix_shingles(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per set and prefix shingle, i.e. one that could be the first shared with a similar set."""
    size = F.size("shingles").cast("long").alias("size")
    shingle = explode("shingles").alias("shingle")
    postings = shingle_sets.select("node", "component", "weight", size, shingle)
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("n_uses"),
        max_by("component", "weight").alias("main_component"),
        expr(_SPANS_COMPONENTS_EXPR),
    )
    spanning = salted_join(
        postings.drop("weight"),
        materialize(shingle_stats.filter("spans").drop("spans"), "tally"),
        "shingle",
    )

    frequency_window = Window.partitionBy("node").orderBy(desc("n_uses"), "shingle")
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_index = pmod(shiftright("shingle", 6), lit(_BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, int(shingle & 63))")
    parities = (
        bit_xor(when(word_index == i, bit_mask).otherwise(0)).over(full_window)
        for i in range(_BITMAP_WORDS)
    )
    return spanning.select(
        *("shingle", "node", "component", "size"),
        expr("component = main_component AS in_main"),
        row_number().over(frequency_window).cast("long").alias("remains"),
        count("*").over(full_window).alias("n_spanning"),
        array(*parities).alias("bitmap"),
    ).filter(f"100 * remains >= {min_percent} * size")
