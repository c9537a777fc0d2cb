"""Broadcast and salted lookup joins for data whose join keys may be heavily skewed."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    map_entries,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from pledgecast.sources.scratch import checkpoint_with_metric
from pledgecast.sources.tables import create_small_dataframe

BROADCAST_LIMIT_SETTING = "spark.pledgecast.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024
# Collecting, hashing and serializing a table uses several times its size in memory.
BROADCAST_HEAP_FRACTION = 1 / 32
BYTES_PER_CELL = 16

SAMPLE_FRACTION = 0.01
# Sampled key counts below this may be sampling noise.
MIN_SAMPLED_PER_TASK = 4
# Salted keys are hash-partitioned, so many small buckets balance tasks better than a few large ones.
SALTS_PER_TASK = 8
_KEY_HASH = "_key_hash"
_SALTS = "_salts"
_SALT = "_salt"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes: the session setting, or a default capped by driver heap size."""
    configured_limit = spark.conf.get(BROADCAST_LIMIT_SETTING, None)
    if configured_limit is not None:
        return int(configured_limit)
    max_heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return min(DEFAULT_BROADCAST_LIMIT, int(max_heap_bytes * BROADCAST_HEAP_FRACTION))


def _estimate_value_size(value: Column, dtype: DataType) -> Column:
    size = lit(BYTES_PER_CELL).cast("long")
    if isinstance(dtype, StringType | BinaryType):
        return size + coalesce(octet_length(value), lit(0))
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_value_size(value[field.name], field.dataType)
                for field in dtype
            ),
            size,
        )
    if isinstance(dtype, ArrayType):
        return coalesce(
            aggregate(
                value,
                size,
                lambda acc, x: acc + _estimate_value_size(x, dtype.elementType),
            ),
            size,
        )
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _estimate_value_size(map_entries(value), ArrayType(entry_type))
    return size


def _size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates in-memory size from the value count and string lengths."""
    fixed_width_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, NumericType | BooleanType)
    ]
    other_sizes = (
        _estimate_value_size(col(f"`{field.name}`"), field.dataType)
        for field in df.schema
        if field not in fixed_width_fields
    )
    return coalesce(
        F.sum(sum(other_sizes, lit(BYTES_PER_CELL * len(fixed_width_fields)))), lit(0)
    )


def find_skewed_keys(df: DataFrame, join_key: str) -> dict[int, int]:
    """Map the `xxhash64` of each skewed key (one that exceeds a task's share of rows) to its number of salts.

    Key frequencies are estimated from a sample. There are fewer skewed keys than shuffle partitions,
    and each gets salts in proportion to the number of tasks its rows would fill.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = (
        df.select(xxhash64(join_key).alias(_KEY_HASH))
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy(_KEY_HASH)
        .count()
    )
    rows_per_task = counts_df.agg(
        greatest(F.sum("count") / n_partitions, lit(MIN_SAMPLED_PER_TASK))
    ).scalar()
    skewed_keys_df = counts_df.select(
        _KEY_HASH, (col("count") / rows_per_task).alias("tasks")
    ).filter("tasks > 1")
    return {
        key_hash: math.ceil(n_tasks * SALTS_PER_TASK)
        for key_hash, n_tasks in skewed_keys_df.collect()
    }


def add_salt_columns(
    df: DataFrame, lookup_df: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a join, replicating lookup rows per salt. The salt is 0 unless the key is skewed in `df`."""
    schema = StructType().add(_KEY_HASH, "long").add(_SALTS, "integer")
    skewed_keys_df = broadcast(
        create_small_dataframe(
            df.sparkSession, find_skewed_keys(df, join_key).items(), schema
        )
    )
    key_hash = xxhash64(col(join_key).try_cast(df.schema[join_key].dataType))
    n_salts = coalesce(_SALTS, lit(1))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.withColumn(_KEY_HASH, key_hash).join(
            skewed_keys_df, _KEY_HASH, "left"
        )
        return joined_df.withColumn(_SALT, salt).drop(_KEY_HASH, _SALTS)

    # The partition ID separates exact duplicate rows and, unlike rand(), is stable across task retries.
    # Adding it instead of hashing it distributes the duplicates round-robin across the salts.
    hashable_cols = [
        f"`{name}`"
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_salt = pmod(
        F.hash(*hashable_cols).cast("long") + spark_partition_id(), n_salts
    ).cast("int")
    return with_salt(df, row_salt), with_salt(
        lookup_df, explode(sequence(lit(0), n_salts - 1))
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join on a salted key, spreading each skewed key across tasks in proportion to its row count."""
    salted_df, salted_lookup_df = add_salt_columns(df, lookup_df, join_key)
    return salted_df.join(salted_lookup_df.hint("merge"), [join_key, _SALT], how).drop(
        _SALT
    )


@dataclass(frozen=True)
class LookupTable:
    """A lookup table with a single join key and a size estimate.

    A table within the broadcast threshold is broadcast to avoid a shuffle. Larger tables use `salted_join`.
    """

    table: DataFrame
    key: str
    size_in_bytes: int

    @classmethod
    def stored(cls, df: DataFrame, join_key: str) -> LookupTable:
        """Create a lookup table from a DataFrame that is cheap to re-read, scanning it to estimate its size."""
        return cls(df, join_key, df.agg(_size_in_bytes(df)).collect()[0][0])

    @classmethod
    def computed(cls, df: DataFrame, join_key: str) -> LookupTable:
        """Create a lookup table by checkpointing `df`, estimating its size in the same pass."""
        checkpointed_df, size = checkpoint_with_metric(df, _size_in_bytes(df))
        return cls(checkpointed_df, join_key, size)

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.size_in_bytes == 0

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is within the session's broadcast threshold."""
        return self.size_in_bytes <= get_broadcast_threshold(self.table.sparkSession)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table; `how` is 'inner', 'left', 'left_semi' or 'left_anti'."""
        if self.is_broadcast:
            return df.join(broadcast(self.table), self.key, how)
        return salted_join(df, self.table, self.key, how)
