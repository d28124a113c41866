"""Inexpensive approximate checks to run between full audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piecework.functions import clock
from piecework.functions.hashing import DEFAULT_SEED, is_sampled
from piecework.functions.logic import all_of, explode_structs, make_struct
from piecework.layout import FRAGMENT_COL, PIECE_COL, Pieces, piece_name
from piecework.operators.audit import get_first_arrivals, is_complete
from piecework.operators.compare import get_expected_keys
from piecework.operators.fragment import split_by_key_range

# 2^14 registers give a standard error of 0.8% in at most 16 kB.
_HLL_PRECISION = 14

# The error of the frequent-items sketch is less than 3.5 / _MAX_TRACKED_VALUES of the row count.
_MAX_TRACKED_VALUES = 4096


def build_daily_sketches(pieces: Pieces, column: str, time_col: str) -> DataFrame:
    """Compute the ``record_count`` and a HyperLogLog ``sketch`` of a column per piece and ``day``."""
    # Hash the values first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(column), _HLL_PRECISION)
    grouped = pieces.stacked().groupBy(
        piece_name(), F.col(time_col).cast("date").alias("day")
    )
    return grouped.agg(F.count("*").alias("record_count"), sketch.alias("sketch"))


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge ``build_daily_sketches`` output into row and distinct counts per piece and period.

    There is one period per day, plus ``all`` for the total across days.
    """
    periods = F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
    return (
        sketches.withColumn("period_name", periods)
        .groupBy(PIECE_COL, "period_name")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def estimate_loss_rate(
    source_df: DataFrame, pieces: Pieces, sample_rate: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each fragment's source row count, sample size and unrecoverable fraction of the sample.

    Sampling is based on a hash of the key, so every table selects the same keys during the scan and
    only those keys are shuffled.
    """
    layout = pieces.layout
    in_sample = is_sampled(sample_rate, seed, *layout.key)
    sample_stats = (
        get_expected_keys(source_df.where(in_sample), pieces.where(in_sample))
        .groupBy(FRAGMENT_COL)
        .agg(
            F.count("*").alias("sample_count"),
            F.avg((~is_complete(layout)).cast("int")).alias("loss_estimate"),
        )
    )
    counts = (
        split_by_key_range(source_df, layout)
        .groupBy(FRAGMENT_COL)
        .agg(F.count("*").alias("source_count"))
    )
    return counts.join(sample_stats, FRAGMENT_COL, "left").fillna(
        0, subset=["sample_count"]
    )


def compute_arrival_lag_percentiles(
    pieces: Pieces, arrival_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute per-fragment percentiles of the lag between a key's first and last column group arriving."""
    arrival_times = [F.col("arrived")[name] for name in pieces.layout.group_names]
    lag = clock.to_micros(F.greatest(*arrival_times)) - clock.to_micros(
        F.least(*arrival_times)
    )
    percentile_structs = (
        make_struct(
            percent_point=percent,
            key_count=F.col("_keys"),
            lag_micros=F.col("_lags")[index],
        )
        for index, percent in enumerate(percents)
    )
    return (
        get_first_arrivals(pieces, arrival_col)
        .where(all_of(time.isNotNull() for time in arrival_times))
        .groupBy(FRAGMENT_COL)
        .agg(
            F.count("*").alias("_keys"),
            F.percentile_approx(lag, [percent / 100 for percent in percents]).alias(
                "_lags"
            ),
        )
        .select(FRAGMENT_COL, explode_structs(percentile_structs))
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.01
) -> DataFrame:
    """Find the values that make up roughly ``min_share`` or more of a fragment's rows, in one pass.

    Each task keeps a fixed-size frequent-items sketch, and only the sketches are shuffled. The
    threshold is 25% below ``min_share``. That margin exceeds the sketch's error bound, so no
    qualifying value is missed.
    """
    threshold = 0.75 * min_share
    max_tracked = max(_MAX_TRACKED_VALUES, round(32 / min_share))
    top_k = F.call_function(
        "approx_top_k", F.col(column), F.lit(round(2 / min_share)), F.lit(max_tracked)
    )
    return (
        df.groupBy(FRAGMENT_COL)
        .agg(top_k.alias("_top"), F.count("*").alias("fragment_rows"))
        .select(
            FRAGMENT_COL,
            F.inline("_top").alias(column, "row_estimate"),
            "fragment_rows",
        )
        .where(F.col("row_estimate") >= threshold * F.col("fragment_rows"))
    )
