"""Chance by hashing. A draw depends on its key alone, so it survives any retry or repartitioning."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

# Greater counts are rarer than the step between two uniform draws.
_UNIT_POISSON_CDF = list(
    itertools.accumulate(1 / (math.e * math.factorial(k)) for k in range(18))
)


def hash_bucket(key: Column | str, seed: int, buckets: int = 100) -> Column:
    """The first eight hex digits of md5('<seed>:<key>') modulo `buckets`; a null key hashes as ''.

    MD5 exists in every SQL engine, so anyone can recompute a row's side.
    """
    digest = md5(concat(lit(f"{seed}:"), coalesce(key, lit(""))))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def uniform(*key: Column) -> Column:
    """A number that is evenly spread over (0, 1)."""
    return (shiftrightunsigned(xxhash64(*key), 12) + 0.5) / 2.0**52


def uniform_to_poisson(chance: Column) -> Column:
    """The Poisson count of mean 1 that a `uniform` draw stands for."""
    at_most = (
        when(chance <= bound, count) for count, bound in enumerate(_UNIT_POISSON_CDF)
    )
    return coalesce(*at_most, lit(len(_UNIT_POISSON_CDF)))
