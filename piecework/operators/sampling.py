"""Deterministic random sampling with exact sample sizes.

Rows are selected in order of a seeded hash of their key, so the sample does not depend on row
order, file layout or the session time zone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from piecework.functions.hashing import DEFAULT_SEED, md5_sample_key
from piecework.functions.logic import int_div
from piecework.operators.keyed import skew_safe_join

# Up to this sample size, each task's top-k rows can be merged in a single partition.
MERGED_SAMPLE_LIMIT = 100

# Hash prefix length in hex digits for bucketing. A 10^12-row stratum has 15 million per bucket.
_BUCKET_DIGITS = 4


def sample_exact(
    df: DataFrame, key: Sequence[str], size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all rows if there are fewer."""
    hashed_df = _add_sampling_hash(df, key, seed)
    if size <= MERGED_SAMPLE_LIMIT:
        return hashed_df.orderBy("_ticket", *key).limit(size).select(*df.columns)
    single_stratum_df = hashed_df.withColumn("_stratum", F.lit(0))
    fraction = size / max(df.count(), 1)
    sample = _sample_by_quota(
        single_stratum_df, "_stratum", key, fraction, quota=lambda _: F.lit(size)
    )
    return sample.select(*df.columns)


def sample_percent(
    df: DataFrame,
    stratum_col: str,
    key: Sequence[str],
    percent: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly ``percent`` percent of the rows in each non-null stratum, rounded up."""

    def quota(stratum_size: Column) -> Column:
        return int_div(stratum_size * percent + 99, 100)

    sample = _sample_by_quota(
        _add_sampling_hash(df, key, seed), stratum_col, key, percent / 100, quota
    )
    return sample.select(*df.columns)


def _add_sampling_hash(df: DataFrame, key: Sequence[str], seed: int) -> DataFrame:
    return df.withColumn(
        "_ticket", md5_sample_key(seed, [df.schema[name] for name in key])
    )


def _sample_by_quota(
    df: DataFrame,
    stratum_col: str,
    key: Sequence[str],
    fraction: float,
    quota: Callable[[Column], Column],
) -> DataFrame:
    """Fill each stratum's quota using a hash histogram, ranking only the buckets that contribute.

    Hashes beyond twice the expected ``fraction`` share one overflow bucket, which keeps the
    histogram small. Only very small strata ever need rows from that bucket.
    """
    num_buckets = 16**_BUCKET_DIGITS
    overflow_bucket = f"{min(math.ceil(2 * fraction * num_buckets), num_buckets - 1):0{_BUCKET_DIGITS}x}"
    bucket_key = [stratum_col, "_bucket"]
    df = df.withColumn(
        "_bucket",
        F.least(F.substring("_ticket", 1, _BUCKET_DIGITS), F.lit(overflow_bucket)),
    )
    stratum_window = Window.partitionBy(stratum_col)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col(
        "count"
    )
    bucket_quotas = (
        df.groupBy(*bucket_key)
        .count()
        .select(
            *bucket_key,
            (quota(F.sum("count").over(stratum_window)) - preceding_count).alias(
                "_places"
            ),
        )
        .where(F.col("_places") > 0)
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_key).orderBy("_ticket", *key)
    )
    candidates = skew_safe_join(df, bucket_quotas, bucket_key).withColumn(
        "_place", rank_in_bucket
    )
    return candidates.where(F.col("_place") <= F.col("_places"))
