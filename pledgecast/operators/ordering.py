"""Ranks, running totals and latest rows for groups that are too large for one task.

A window partitioned by group processes the whole group in a single task. These operators range-partition
the rows instead: each range is aggregated independently, and only the per-range subtotals are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from pledgecast.sources.scratch import checkpoint, checkpoint_with_metric

RANGE = "_range"
# Up to this many rows, sorting in a single task is faster than sampling and range partitioning.
ROWS_FOR_ONE_TASK = 100_000


def with_sort_range(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows by `groups` and `order_by`, and add the partition ID as `RANGE`.

    Tied rows land in the same partition, so aggregate ties first. The boundaries are sampled and vary
    between evaluations: checkpoint the result if a plan uses it more than once.
    """
    return df.repartitionByRange(*groups, *order_by).withColumn(
        RANGE, spark_partition_id()
    )


def with_value_range(df: DataFrame, value_column: str) -> DataFrame:
    """Add `RANGE`, the ascending quantile bucket of `value_column`, without shuffling the rows.

    Buckets are assigned by binary search over approximate quantiles, one per shuffle partition.
    """
    n_ranges = max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    probabilities = expr(
        f"array({', '.join(f'{i / n_ranges}D' for i in range(1, n_ranges))})"
    )
    # Reference every column to keep the child plan identical, so its shuffle is reused instead of recomputed.
    value = when(F.hash(*df.columns) != 0, col(value_column))
    boundaries = df.agg(percentile_approx(value, probabilities, 10 * n_ranges)).scalar()
    strides = lit([2**power for power in reversed(range(n_ranges.bit_length()))])

    def advance_search(index: Column, stride: Column) -> Column:
        return when(
            get("_cuts", index + stride - 1) < col(value_column), index + stride
        ).otherwise(index)

    return (
        df.withColumn("_cuts", boundaries)
        .withColumn(RANGE, aggregate(strides, lit(0), advance_search))
        .drop("_cuts")
    )


def cumulative_window(
    groups: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return a window from the first row of a group to the current row."""
    return (
        Window.partitionBy(*groups)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum `running_<name>` and group total `total_<name>` for each of `sum_columns`.

    Group columns must not be null, and `order_by` must be unique within a group.
    """
    partitioned_df = checkpoint(with_sort_range(df, groups, order_by))
    range_keys = [*groups, RANGE]
    offset_window = cumulative_window(groups, [RANGE])
    range_window = cumulative_window(range_keys, order_by)
    group_window = Window.partitionBy(*groups)
    offsets = (
        partitioned_df.groupBy(*range_keys)
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .select(
            *range_keys,
            *(
                (F.sum(name).over(offset_window) - col(name)).alias(f"before_{name}")
                for name in sum_columns
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in sum_columns
            ),
        )
    )
    return partitioned_df.join(offsets, range_keys).select(
        *df.columns,
        *(
            (col(f"before_{name}") + F.sum(name).over(range_window)).alias(
                f"running_{name}"
            )
            for name in sum_columns
        ),
        *(f"total_{name}" for name in sum_columns),
    )


def with_rank(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `rank`, each row's zero-based position within its group, and `group_size`.

    Intended for a small, fixed number of groups of any size, such as the columns of a table: the
    broadcast offsets have one row per range plus one per group.
    """
    return _rank_within_groups(
        *checkpoint_with_metric(df, count("*")), groups, order_by
    )


def top_k_by_count(
    df: DataFrame, groups: Sequence[str], count_column: str, name: str, limit: Column
) -> DataFrame:
    """Return each group's top `limit` rows by `count_column` with a zero-based `rank`, breaking ties by `name`.

    `limit` may vary by group, and null means no limit. A histogram of the counts gives the minimum qualifying
    count, so the long tail below it is never sorted. Like `with_rank`, this assumes a small number of groups.
    """
    candidates, n_rows = checkpoint_with_metric(df, count("*"))
    if n_rows > ROWS_FOR_ONE_TASK:
        group_key = struct(lit(0), *groups).alias("_group")
        n_above = F.sum("_rows").over(
            cumulative_window(groups, [desc(count_column)])
        ) - col("_rows")
        histogram = candidates.groupBy(*groups, count_column).agg(
            count("*").alias("_rows")
        )
        top_bins = histogram.withColumn("_is_reached", n_above < limit).filter(
            "_is_reached IS NOT FALSE"
        )
        thresholds = top_bins.groupBy(group_key).agg(
            F.min(count_column).alias("_least"), F.sum("_rows").alias("_rows")
        )
        thresholds, n_rows = checkpoint_with_metric(
            thresholds, expr("coalesce(sum(_rows), 0)")
        )
        candidates = (
            candidates.select("*", group_key)
            .join(broadcast(thresholds), "_group")
            .filter(col(count_column) >= col("_least"))
        )
    ranked_df = _rank_within_groups(
        candidates.select(*df.columns), n_rows, groups, [desc(count_column), name]
    )
    return ranked_df.filter(coalesce(col("rank") < limit, lit(True))).drop("group_size")


def _rank_within_groups(
    df: DataFrame, n_rows: int, groups: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    group_window = Window.partitionBy(*groups)
    if n_rows <= ROWS_FOR_ONE_TASK:
        rank = F.row_number().over(group_window.orderBy(*order_by)).cast("bigint") - 1
        return df.withColumns(
            {"rank": rank, "group_size": count("*").over(group_window)}
        )

    sorted_df = with_sort_range(df, groups, order_by).sortWithinPartitions(
        *groups, *order_by
    )
    indexed_df = checkpoint(sorted_df.withColumn("_row", monotonically_increasing_id()))
    range_keys = [*groups, RANGE]
    rows_before = F.sum("_size").over(cumulative_window(groups, [RANGE])) - col("_size")
    offsets = (
        indexed_df.groupBy(*range_keys)
        .agg(F.min("_row").alias("_first"), count("*").alias("_size"))
        .withColumns(
            {
                "_offset": rows_before - col("_first"),
                "group_size": F.sum("_size").over(group_window),
            }
        )
    )
    # A struct makes the join null-safe: unlike plain columns, null struct fields compare as equal.
    join_key = struct(*range_keys).alias("_stretch")
    joined_df = indexed_df.select("*", join_key).join(
        broadcast(offsets.select(join_key, "_offset", "group_size")), "_stretch"
    )
    return joined_df.select(*df.columns, expr("_row + _offset AS rank"), "group_size")


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a one-based row number in `place`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000) Spark applies the limit in
    every task before the shuffle, so no single task receives all rows of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by `recency_columns`, treating null as oldest.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*recency_columns)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")
