"""Deterministic sampling and row checksums.

``rand`` depends on partitioning, so a task retry or a second read can produce different values.
A seeded hash of the row key is reproducible on any cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType

from piecework.functions import clock

DEFAULT_SEED = 42

_SAMPLING_RESOLUTION = 2**53


def hash_bucket(num_buckets: int, seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniformly distributed integer in ``[0, num_buckets)``."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(num_buckets))


def is_sampled(probability: float, seed: int, *columns: Column | str) -> Column:
    """Return true with the given probability. Rows with equal ``columns`` get the same result."""
    return hash_bucket(_SAMPLING_RESOLUTION, seed, *columns) < int(
        probability * _SAMPLING_RESOLUTION
    )


def md5_sample_key(seed: int, key_fields: Sequence[StructField]) -> Column:
    """Return the hex MD5 of ``<seed>|<key column>|...``, which other systems can reproduce."""
    parts = [
        (
            clock.format_timestamp(F.col(field.name))
            if isinstance(field.dataType, TimestampNTZType)
            else F.col(field.name).cast("string")
        )
        for field in key_fields
    ]
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *parts))


def checksum_agg(columns: Sequence[str]) -> Column:
    """Aggregate rows into an order-independent checksum of their values and count.

    The checksum covers the sums of two independent 64-bit row hashes. Unlike XOR, sums detect
    pairs of duplicate rows, and they support partial aggregation before the shuffle. Spark's hash
    skips nulls, so a null indicator for each column is hashed too.
    """
    hash_inputs = [*columns, *(F.col(name).isNull() for name in columns)]
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28,0)"))
        for seed in (1, 2)
    )
    return F.md5(F.concat_ws(":", F.count("*"), *hash_sums)).alias("digest")
