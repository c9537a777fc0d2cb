"""Approximate nearest neighbour search by inner product, using learned partitions.

A classifier assigns each vector to its most probable partition. Each query probes several of its most
probable partitions, and the candidates in them are ranked exactly. The number of probes needed depends on
how clustered the data is, so it is chosen by measuring recall against a full scan.

Duplicate vectors have equal scores, and ties go to the smaller id. Only the first few duplicates can
therefore appear in any result, so only those are scored.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_min,
    col,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from pledgecast.llm.array_files import read_arrays, write_arrays
from pledgecast.llm.batches import (
    Batches,
    map_batches,
    concat_ranges,
    matrix_to_list_array,
)
from pledgecast.llm.routing import Router
from pledgecast.operators.joins import LookupTable
from pledgecast.operators.ordering import top_k_per_group
from pledgecast.sources import storage
from pledgecast.sources.scratch import materialize
from pledgecast.sources.tables import write_parquet

MIN_SAMPLED_PER_PARTITION = 32
_SCORES_PER_BATCH = 1_000_000
_NEIGHBOUR_SCHEMA = (
    "query_id long, query_key long, vec_id long, score double, partition int"
)
_VECTORS_TABLE = "vectors"
_ROUTER_FILE = "router.npz"


@dataclass(frozen=True)
class IndexSettings:
    """Size limits and recall target for an index.

    Partitions are learned from a hash-based sample of `sample_rows` distinct vectors, each linked to
    `graph_degree` neighbours. A similar sample of `audit_queries` queries is run as a full scan to get the
    ground truth, and a search probes the fewest partitions that reach `target_recall` on that sample.
    Each task compares at most about `block_rows` vectors with the same number of queries.
    """

    partitions: int = 64
    sample_rows: int = 8_192
    graph_degree: int = 10
    audit_queries: int = 256
    target_recall: float = 0.96
    block_rows: int = 32_768
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                self.partitions,
                self.sample_rows,
                self.graph_degree,
                self.audit_queries,
                self.block_rows,
            )
            < 1
        ):
            raise ValueError("all sizes must be at least 1")
        if not 0 < self.target_recall <= 1:
            raise ValueError("target_recall must be above 0 and at most 1")


@dataclass(frozen=True)
class PartitionIndex:
    """An index of valid vectors (`vec_id, embedding, key, partition`) and the classifier that partitioned them."""

    vectors: DataFrame
    router: Router
    settings: IndexSettings

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> PartitionIndex:
        """Build an index from `embeddings` (`vec_id`, `embedding`).

        Rows with a null id are skipped, as are vectors that are null, empty or all zeros, or that contain
        a null or non-finite component. Shorter vectors are zero-padded to the length of the longest.
        """
        valid_vectors = _select_valid_vectors(embeddings, settings.seed)
        dimension = valid_vectors.agg(F.max(F.size("embedding"))).first()[0]
        if dimension is None:
            router = Router(np.zeros((1, 1)), np.zeros(1))
        else:
            hashed = valid_vectors.select(
                "embedding", xxhash64(lit(settings.seed), "embedding").alias("key")
            )
            sample = _to_matrix(
                _sample_vectors(hashed, settings.sample_rows)["embedding"], dimension
            )
            n_partitions = max(
                1, min(settings.partitions, len(sample) // MIN_SAMPLED_PER_PARTITION)
            )
            router = Router.fit(
                sample, n_partitions, settings.graph_degree, settings.seed
            )
        routed = (
            _route_vectors(valid_vectors, router, 1)
            .withColumn("partition", col("partitions")[0])
            .drop("partitions")
        )
        return cls(materialize(routed, "vector-index"), router, settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PartitionIndex:
        """Load a saved index, which returns the same results as the original. Vectors are read lazily."""
        arrays = read_arrays(spark, storage.child(path, _ROUTER_FILE))
        router = Router(arrays.pop("weights"), arrays.pop("biases"))
        settings = IndexSettings(
            **{name: value.item() for name, value in arrays.items()}
        )
        return cls(
            spark.read.parquet(storage.child(path, _VECTORS_TABLE)), router, settings
        )

    def save(self, path: str) -> None:
        """Save the index to a new directory. The router is written last, so a partial write cannot be loaded."""
        spark = self.vectors.sparkSession
        if storage.exists(spark, path):
            raise FileExistsError(path)
        write_parquet(self.vectors, storage.child(path, _VECTORS_TABLE))
        write_arrays(
            spark,
            storage.child(path, _ROUTER_FILE),
            **asdict(self.router),
            **asdict(self.settings),
        )

    def recall_by_probes(self, queries: DataFrame, k: int) -> np.ndarray:
        """Return recall@k on a sample of `queries` for 1, 2, 3, ... probes."""
        sample = _sample_vectors(
            self._usable_queries(queries), self.settings.audit_queries
        )
        dimension = self.router.dimension
        scored = map_batches(
            self.vectors,
            lambda batches: (
                _find_nearest_neighbours(sample, batch, k, dimension)
                for batch in batches
            ),
            _NEIGHBOUR_SCHEMA,
        )
        ground_truth = (
            _top_k_per_query(scored, k).select("query_key", "partition").toArrow()
        )
        if not len(ground_truth):
            return np.ones(self.router.n_partitions)
        partition_ranks = np.argsort(
            self.router.ranking(_to_matrix(sample["embedding"], dimension)), axis=1
        )
        query_indices = pc.index_in(
            ground_truth["query_key"], value_set=sample["key"].combine_chunks()
        ).to_numpy()
        probe_ranks = partition_ranks[
            query_indices, ground_truth["partition"].to_numpy()
        ]
        return np.bincount(
            probe_ranks, minlength=self.router.n_partitions
        ).cumsum() / len(probe_ranks)

    def search(
        self, queries: DataFrame, k: int, probes: int | None = None
    ) -> DataFrame:
        """Find the approximate `k` nearest neighbours of each row in `queries` (`vec_id`, `embedding`).

        Returns `query_id, rank, vec_id, score`. The score is the double-precision inner product, and ties go
        to the smaller id. Rows with the query's own id are excluded; if at most `k` remain, all are returned.
        Invalid queries (see `build`) return no rows. Queries are deduplicated, but a duplicate vector can be
        returned once per occurrence. Neither side is broadcast, so both can be arbitrarily large.
        """
        queries = materialize(
            self._usable_queries(queries).dropDuplicates(["vec_id", "key"]), "queries"
        )
        candidates = _cap_duplicate_vectors(self.vectors, k)
        vector_counts = self._partition_sizes(candidates)
        if probes is None:
            recalls = replace(self, vectors=candidates).recall_by_probes(queries, k)
            probes = 1 + int(np.searchsorted(recalls, self.settings.target_recall))
            # Ensure each query has k candidates besides itself, even if it probes the smallest partitions.
            probes = max(
                probes, 1 + int(np.searchsorted(np.sort(vector_counts).cumsum(), k + 1))
            )
        routed = materialize(
            _route_vectors(queries, self.router, probes), "routed-queries"
        )
        query_side = routed.withColumn("partition", explode("partitions")).drop(
            "partitions"
        )

        # Split oversized partitions into blocks on both sides; each pair of blocks forms one cogroup.
        vector_blocks = self._n_blocks(vector_counts)
        query_blocks = self._n_blocks(self._partition_sizes(query_side))
        vector_side = candidates.withColumn("vector_block", pmod("key", vector_blocks))
        vector_side = vector_side.withColumn(
            "query_block", explode(sequence(lit(0), query_blocks - 1))
        )
        query_side = query_side.withColumn("query_block", pmod("key", query_blocks))
        query_side = query_side.withColumn(
            "vector_block", explode(sequence(lit(0), vector_blocks - 1))
        )
        group_keys = ["partition", "vector_block", "query_block"]
        dimension = self.router.dimension

        def search_block(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [_find_nearest_neighbours(query_table, vector_table, k, dimension)]
            )

        scored = (
            query_side.groupBy(*group_keys)
            .cogroup(vector_side.groupBy(*group_keys))
            .applyInArrow(search_block, _NEIGHBOUR_SCHEMA)
        )
        return _top_k_per_query(scored, k).select(
            "query_id", col("place").alias("rank"), "vec_id", "score"
        )

    def _usable_queries(self, queries: DataFrame) -> DataFrame:
        # Truncate to the index dimension, since any further components would be multiplied by zero.
        seed = self.settings.seed
        truncated = F.slice("embedding", 1, self.router.dimension)
        return _select_valid_vectors(
            _select_valid_vectors(queries, seed).withColumn("embedding", truncated),
            seed,
        )

    def _partition_sizes(self, df: DataFrame) -> np.ndarray:
        counts = dict(df.groupBy("partition").count().collect())
        return np.array(
            [counts.get(partition, 0) for partition in range(self.router.n_partitions)]
        )

    def _n_blocks(self, sizes: np.ndarray) -> Column:
        block_rows = min(self.settings.block_rows, max(1, 2 * sizes.mean()))
        counts = ", ".join(f"{max(1, math.ceil(size / block_rows))}L" for size in sizes)
        return expr(f"array({counts})[`partition`]")


def _select_valid_vectors(embeddings: DataFrame, seed: int) -> DataFrame:
    """Return the valid `vec_id, embedding` rows, with a hash of both columns as `key`."""
    vectors = embeddings.select(col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL"
    )
    # NaN sorts above infinity.
    magnitude = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = get(sort_array("embedding"), 0).isNotNull()
    valid_vectors = vectors.filter(
        (magnitude > 0) & (magnitude < math.inf) & has_no_nulls
    )
    return valid_vectors.withColumn("key", xxhash64(lit(seed), "vec_id", "embedding"))


def _cap_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Drop excess duplicates that cannot appear in any query's top `k`.

    A query excludes only one id, so after capping each id at `k` copies of a vector, the first `2 * k` suffice.
    """
    hashed = vectors.withColumn("content", xxhash64("embedding"))
    counts = hashed.groupBy("content").count()
    hot_keys = LookupTable.computed(
        counts.filter(col("count") > 2 * k).select("content"), "content"
    )
    if hot_keys.is_empty:
        return vectors
    capped_per_id = top_k_per_group(
        hot_keys.join(hashed, "left_semi"), ["embedding", "vec_id"], ["key"], k
    )
    capped = top_k_per_group(capped_per_id, ["embedding"], ["vec_id"], 2 * k).select(
        *vectors.columns
    )
    return (
        hot_keys.join(hashed, "left_anti")
        .select(*vectors.columns)
        .union(materialize(capped, "first-copies"))
    )


def _sample_vectors(vectors: DataFrame, n_rows: int) -> pa.Table:
    """Collect the `n_rows` distinct vectors with the smallest keys, shuffling only about twice that many."""
    fraction = min(
        1,
        (2 * n_rows + 100)
        / max(1, vectors.agg(approx_count_distinct("key")).first()[0]),
    )
    prefiltered = vectors.filter(
        col("key") <= min(int(fraction * 2**64), 2**64 - 1) - 2**63
    )
    return prefiltered.dropDuplicates(["key"]).orderBy("key").limit(n_rows).toArrow()


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    matrix = np.zeros((len(embeddings), dimension))
    flat_indices = concat_ranges(
        np.arange(len(matrix)) * dimension, np.asarray(pc.list_value_length(embeddings))
    )
    matrix.ravel()[flat_indices] = pc.list_flatten(embeddings)
    return matrix


def _route_vectors(vectors: DataFrame, router: Router, probes: int) -> DataFrame:
    def route_batches(batches: Batches) -> Batches:
        for batch in batches:
            ranking = router.ranking(_to_matrix(batch["embedding"], router.dimension))
            yield batch.append_column(
                "partitions", matrix_to_list_array(ranking[:, :probes])
            )

    return map_batches(
        vectors, route_batches, f"{vectors.schema.toDDL()}, partitions array<int>"
    )


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        scored, ["query_id", "query_key"], [desc("score"), "vec_id"], k
    )


def _find_nearest_neighbours(
    queries: pa.Table, vectors: pa.Table | pa.RecordBatch, k: int, dimension: int
) -> pa.RecordBatch:
    """Return each query's exact `k` nearest neighbours in `vectors`.

    Candidates are shortlisted by matrix multiplication. Its rounding error depends on a vector's position
    in the matrix, so candidates are rescored in component order to give identical vectors identical scores.
    """
    query_matrix = _to_matrix(queries["embedding"], dimension)
    vector_matrix = _to_matrix(vectors["embedding"], dimension)
    query_ids = np.asarray(queries["vec_id"])
    vector_ids = np.asarray(vectors["vec_id"])
    tolerance = (
        4
        * dimension
        * np.finfo(float).eps
        * np.abs(query_matrix).sum(axis=1)
        * np.abs(vector_matrix).max(initial=0)
    )
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    batch_size = max(1, _SCORES_PER_BATCH // max(1, len(vector_matrix)))
    kth_index = max(0, len(vector_matrix) - k)
    for start in range(0, len(query_matrix) if len(vector_matrix) else 0, batch_size):
        batch_slice = slice(start, start + batch_size)
        ids_differ = query_ids[batch_slice, None] != vector_ids
        approx_scores = np.where(
            ids_differ, query_matrix[batch_slice] @ vector_matrix.T, -np.inf
        )
        threshold = (
            np.partition(approx_scores, kth_index, axis=1)[:, kth_index]
            - tolerance[batch_slice]
        )
        rows, columns = np.nonzero((approx_scores >= threshold[:, None]) & ids_differ)
        rows, scores = rows + start, np.zeros(len(rows))
        for component in range(dimension):
            scores += query_matrix[rows, component] * vector_matrix[columns, component]
        order = np.lexsort((vector_ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        results.append((rows[top_k], columns[top_k], scores[top_k]))
    rows, columns, scores = map(np.concatenate, zip(*results))
    return pa.record_batch(
        {
            "query_id": query_ids[rows],
            "query_key": np.asarray(queries["key"])[rows],
            "vec_id": vector_ids[columns],
            "score": scores,
            "partition": np.asarray(vectors["partition"])[columns],
        }
    )
