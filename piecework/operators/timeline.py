"""As-of joins, time-based matching and sessionization.

Time is bucketed so that no join or window partition holds the full history of a hot key in a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from piecework.functions import clock
from piecework.operators.keyed import last_per_key
from piecework.sources.scratch import broadcast_if_small, materialize

# Bucket width in tolerances. Wider buckets replicate fewer events but enlarge window partitions.
_TOLERANCES_PER_PERIOD = 6
_CELL_DURATION = timedelta(seconds=1)


def time_bucket(ts: Column, tolerance: timedelta) -> Column:
    """Return the time bucket to search for matches within ``tolerance`` of ``ts``."""
    return clock.period_index(ts, tolerance * _TOLERANCES_PER_PERIOD)


def candidate_time_buckets(ts: Column, tolerance: timedelta) -> Column:
    """Return the one or two time buckets that may contain a match for ``ts``."""
    buckets = (
        time_bucket(ts + F.lit(offset), tolerance) for offset in (-tolerance, tolerance)
    )
    return F.array_distinct(F.array(*buckets))


def asof_join_nearest(
    probes: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """As-of join ``probes`` to the nearest ``earlier`` and ``later`` event with the same key.

    Both are structs of the event's columns excluding ``by``, or null if no event is within the
    tolerance in that direction. An event with the same timestamp as the probe counts as both.
    Each input should have one row per key and timestamp.
    """
    ts = F.col(time_col)
    timeline = probes.withColumn("_period", time_bucket(ts, tolerance)).unionByName(
        events.select(
            *by,
            time_col,
            F.struct(*(name for name in events.columns if name not in by)).alias(
                "_event"
            ),
            F.explode(candidate_time_buckets(ts, tolerance)).alias("_period"),
        ),
        allowMissingColumns=True,
    )
    is_probe = F.col("_event").isNull()

    def last_event(sort_order: Column) -> Column:
        window = Window.partitionBy(*by, "_period").orderBy(sort_order, is_probe)
        return F.last("_event", True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def apply_tolerance(side: str) -> Column:
        return F.when(
            F.abs(F.col(side)[time_col] - ts) <= F.lit(tolerance), F.col(side)
        ).alias(side)

    return (
        timeline.withColumns(
            {"earlier": last_event(ts.asc()), "later": last_event(ts.desc())}
        )
        .where(is_probe)
        .select(*probes.columns, apply_tolerance("earlier"), apply_tolerance("later"))
    )


def asof_join_backward(
    probes: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Backward as-of join a small set of distinct ``probes`` to a very large ``events`` table.

    Adds ``earlier`` as defined by ``asof_join_nearest``. Timestamp ties resolve to the greatest
    event. Events in buckets that no probe can match are filtered out first. The rest are searched
    within each second, then among the last events of each second, so even a hot key that fills
    every bucket is spread over one window partition per second.
    """
    ts, cell_key = F.col(time_col), [*by, "_cell"]
    probe_buckets = materialize(
        probes.select(
            *by, F.explode(candidate_time_buckets(ts, tolerance)).alias("_period")
        ).distinct()
    )
    events = events.withColumn("_period", time_bucket(ts, tolerance))
    candidates = events.join(
        broadcast_if_small(probe_buckets), probe_buckets.columns, "left_semi"
    ).drop("_period")
    cell_index = clock.period_index(ts, _CELL_DURATION)
    probes = probes.withColumn("_cell", cell_index)
    candidates = materialize(
        last_per_key(candidates, [*by, time_col], []).withColumn("_cell", cell_index)
    )

    first_probes = probes.groupBy(*cell_key).agg(F.min(time_col).alias(time_col))
    last_events = last_per_key(candidates, cell_key, [time_col]).drop("_cell")
    prior_events = asof_join_nearest(first_probes, last_events, by, time_col, tolerance)
    prior_events = prior_events.select(*cell_key, F.col("earlier").alias("_carried"))
    fallback_event = F.when(
        ts - F.col("_carried")[time_col] <= F.lit(tolerance), F.col("_carried")
    )
    return (
        asof_join_nearest(probes, candidates, cell_key, time_col, tolerance)
        .join(prior_events, cell_key)
        .withColumn("earlier", F.coalesce("earlier", fallback_event))
        .drop("_cell", "_carried", "later")
    )


def find_one_to_one_matches(
    df: DataFrame,
    is_probe: Column,
    by: Sequence[str],
    time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Match probe and non-probe rows that are each other's only candidate within ``tolerance``.

    ``df`` must be unique on ``by`` and ``time_col``. Returns the matched probes, with the non-probe
    row's timestamp as ``match``. Uses running counts instead of enumerating pairs, so dense time
    ranges cost no more than sparse ones.
    """
    ts = F.col(time_col)
    tolerance_micros = tolerance // clock.MICROSECOND
    window = Window.partitionBy(*by, "_period").orderBy(clock.to_micros(ts))
    through_upper_bound = window.rangeBetween(
        Window.unboundedPreceding, tolerance_micros
    )
    before_lower_bound = window.rangeBetween(
        Window.unboundedPreceding, -tolerance_micros - 1
    )

    def unique_match_time(condition: Column) -> Column:
        count = F.count_if(condition).over(through_upper_bound) - F.count_if(
            condition
        ).over(before_lower_bound)
        return F.when(
            count == 1, F.max(F.when(condition, ts)).over(through_upper_bound)
        )

    matched_df = (
        df.withColumn("_period", F.explode(candidate_time_buckets(ts, tolerance)))
        .withColumn(
            "_other",
            F.when(is_probe, unique_match_time(~is_probe)).otherwise(
                unique_match_time(is_probe)
            ),
        )
        .where(
            (F.col("_period") == time_bucket(ts, tolerance))
            & F.col("_other").isNotNull()
        )
    )
    probe_ts = F.when(is_probe, ts).otherwise(F.col("_other")).alias(time_col)
    match_ts = F.when(is_probe, F.col("_other")).otherwise(ts).alias("match")
    return (
        matched_df.groupBy(*by, probe_ts, match_ts)
        .count()
        .where("count = 2")
        .drop("count")
    )


def find_session_starts(spans: DataFrame, by: str, gap: timedelta) -> DataFrame:
    """For each ``by`` and ``period``, return the period in which its session began as ``session``.

    ``spans`` has ``first_time`` and ``last_time`` within numbered periods of length ``gap``. A
    session ends after inactivity longer than ``gap``, which cannot occur within a single period.
    The window therefore holds at most one row per period, however many events a key has.
    """
    window = Window.partitionBy(by).orderBy("period")
    idle_time = F.col("first_time") - F.lag("last_time").over(window)
    is_session_start = F.coalesce(idle_time > F.lit(gap), F.lit(True))
    return (
        spans.groupBy(by, "period")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
        .withColumn("_opening", F.when(is_session_start, F.col("period")))
        .select(by, "period", F.max("_opening").over(window).alias("session"))
    )
