"""Forecast the daily row count of each fragment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piecework.functions import clock
from piecework.layout import FRAGMENT_COL, Layout
from piecework.operators.fragment import fragment_for_key
from piecework.sources.scratch import materialize


def forecast_daily_rows(
    df: DataFrame, layout: Layout, time_col: str, days_ahead: int
) -> DataFrame:
    """Fit a least-squares trend to each fragment's daily row count and extrapolate past the last date.

    Days without rows count as 0. They contribute nothing to the two sums that determine the fit,
    so missing dates do not need to be filled in.
    """
    day = F.col(time_col).cast("date").alias("day")
    daily_counts = materialize(
        df.groupBy(fragment_for_key(layout).alias(FRAGMENT_COL), day).count()
    )
    first_day, last_day = (
        d or date.min for d in daily_counts.agg(F.min("day"), F.max("day")).first()
    )
    num_days = (last_day - first_day).days + 1
    centered_day = F.datediff("day", clock.calendar_day(first_day)) - (num_days - 1) / 2
    sum_of_squares = num_days * (num_days**2 - 1) / 12 or 1

    fragments_df = daily_counts.limit(1).select(
        F.explode(F.lit(layout.fragment_names)).alias(FRAGMENT_COL)
    )
    trends_df = daily_counts.groupBy(FRAGMENT_COL).agg(
        (F.sum("count") / num_days).alias("daily_mean"),
        (F.sum(centered_day * F.col("count")) / sum_of_squares).alias("daily_growth"),
    )
    expected_rows = F.col("daily_mean") + F.col("daily_growth") * centered_day
    horizon = F.sequence(
        clock.calendar_day(last_day) + 1, clock.calendar_day(last_day) + days_ahead
    )
    return (
        fragments_df.join(trends_df, FRAGMENT_COL, "left")
        .fillna(0.0)
        .withColumn("day", F.explode(horizon))
        .select(
            FRAGMENT_COL,
            F.col("day").alias("forecast_day"),
            "daily_growth",
            F.greatest(expected_rows, F.lit(0.0)).alias("expected_rows"),
        )
    )
