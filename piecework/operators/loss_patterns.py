"""Analysis of data loss patterns over time: consecutive runs, outages and incidents."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from piecework.functions import clock
from piecework.functions.logic import explode_structs, make_struct
from piecework.layout import FRAGMENT_COL, PIECE_COL, Pieces, piece_name
from piecework.operators.audit import holds
from piecework.operators.compare import get_expected_keys
from piecework.operators.graph import connected_components
from piecework.operators.keyed import skew_safe_join
from piecework.operators.ordering import add_row_numbers
from piecework.operators.timeline import find_session_starts
from piecework.sources.scratch import materialize


def loss_runs(flagged_df: DataFrame, by: str, time: str) -> DataFrame:
    """Find runs of consecutive ``is_lost`` rows for each value of ``by``, ordered by ``time``.

    This is a gaps-and-islands query: within a run, the row number among all rows minus the row
    number among lost rows is constant. Row numbers are global, so no single task has to hold the
    full history of one value.
    """
    numbered_df = add_row_numbers(
        flagged_df.select(by, time, "is_lost"), [by, time], "_among_all"
    )
    lost_df = add_row_numbers(
        numbered_df.where("is_lost"), ["_among_all"], "_among_lost"
    )
    run_id = (F.col("_among_all") - F.col("_among_lost")).alias("_run")
    runs = lost_df.groupBy(by, run_id).agg(
        F.min(time).alias(f"first_{time}"),
        F.max(time).alias(f"last_{time}"),
        F.count("*").alias("lost_count"),
    )
    return runs.drop("_run")


def compute_loss_bias(
    flagged_df: DataFrame, by: str, measures: Mapping[str, str]
) -> DataFrame:
    """Compute counts and means of kept and lost rows per ``by``; ``measures`` maps labels to columns."""
    status_filters = {"kept": ~F.col("is_lost"), "lost": F.col("is_lost")}
    counts = (
        F.count_if(condition).alias(f"{status}_count")
        for status, condition in status_filters.items()
    )
    means = (
        F.avg(F.when(condition, F.col(column))).alias(f"{status}_mean_{label}")
        for label, column in measures.items()
        for status, condition in status_filters.items()
    )
    return flagged_df.groupBy(by).agg(*counts, *means)


def outage_windows(source_df: DataFrame, pieces: Pieces, time: str) -> DataFrame:
    """Find windows of consecutive hours in which a piece is missing more than half of its rows."""
    groups = pieces.layout.groups
    hourly_counts = (
        get_expected_keys(source_df, pieces)
        .groupBy(FRAGMENT_COL, clock.truncate_to_hour(F.col(time)).alias("hour"))
        .agg(
            F.count("*").alias("expected"),
            *(
                F.count_if(~holds(group)).alias(f"_missing_{group.name}")
                for group in groups
            ),
        )
    )
    missing_per_piece = (
        make_struct(
            piece_name=piece_name(F.lit(group.name)),
            missing=F.col(f"_missing_{group.name}"),
        )
        for group in groups
    )
    # Each window partition has at most one row per calendar hour, regardless of table size.
    outage_hour_number = F.row_number().over(
        Window.partitionBy(PIECE_COL).orderBy("hour")
    )
    return (
        hourly_counts.select("hour", "expected", explode_structs(missing_per_piece))
        .where(F.col("missing") * 2 > F.col("expected"))
        .withColumn(
            "_stretch",
            clock.period_index(F.col("hour"), clock.HOUR) - outage_hour_number,
        )
        .groupBy(PIECE_COL, "_stretch")
        .agg(
            F.min("hour").alias("window_start"),
            (F.max("hour") + F.lit(clock.HOUR)).alias("window_end"),
            F.sum("expected").alias("expected_count"),
            F.sum("missing").alias("missing_count"),
        )
        .drop("_stretch")
    )


def loss_incidents(
    lost_df: DataFrame, gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Cluster lost readings, linking those at most ``gap`` apart that share a vehicle or location.

    This avoids a pairwise self-join. Each reading belongs to one vehicle session and one location
    session and forms an edge between them. Incidents are the connected components of that graph.
    """
    visits = materialize(
        lost_df.groupBy(
            "vin", "location_name", clock.period_index(F.col("ts"), gap).alias("period")
        )
        .agg(F.min("ts"), F.max("ts"), F.count("*"))
        .toDF("vin", "location_name", "period", "first_time", "last_time", "readings")
    )

    def sessionize(by: str, endpoint_col: str) -> DataFrame:
        # Start session IDs with the time so that connected sessions sort close together.
        session_id = F.concat_ws(
            "|", F.col("session").cast("string"), F.lit(endpoint_col), by
        )
        return find_session_starts(visits, by, gap).select(
            by, "period", session_id.alias(endpoint_col)
        )

    with_vehicle_session = visits.join(sessionize("vin", "a"), ["vin", "period"])
    edges = materialize(
        skew_safe_join(
            with_vehicle_session,
            sessionize("location_name", "b"),
            ["location_name", "period"],
        )
    )
    incidents = connected_components(edges).toDF("a", "incident")
    return (
        skew_safe_join(edges, incidents, ["a"])
        .groupBy("incident")
        .agg(
            F.min(
                make_struct(first_ts=F.col("first_time"), first_vin=F.col("vin"))
            ).alias("_first"),
            F.max("last_time").alias("last_ts"),
            F.sum("readings").alias("lost_count"),
            F.count_distinct("vin").alias("vehicle_count"),
            F.count_distinct("location_name").alias("location_count"),
        )
        .select("_first.*", "last_ts", "lost_count", "vehicle_count", "location_count")
    )
