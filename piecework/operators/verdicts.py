"""Validation results and summary metrics for a run. ``FAIL`` is returned as data, never raised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piecework.functions.logic import explode_structs, make_struct, verdict
from piecework.operators.audit import MISSING_PIECE
from piecework.operators.keyed import union_all


def compare_counts(source_count: DataFrame, rebuilt_count: DataFrame) -> DataFrame:
    """Combine two single-row ``record_count`` results and report whether they match.

    Only counts are compared, so changed values and losses offset by duplicate rows still pass.
    """
    combined_df = union_all(
        [source_count.toDF("original_count"), rebuilt_count.toDF("rebuilt_count")]
    )
    counts = combined_df.agg(*(F.sum(name).alias(name) for name in combined_df.columns))
    return counts.select(
        "*", verdict(F.col("original_count") == F.col("rebuilt_count"))
    )


def format_loss_locations(loss_summary: DataFrame) -> DataFrame:
    """A loss summary as one line of text, such as ``H3_Operational = 30 records``."""
    return loss_summary.agg(_loss_locations_expr().alias("missing_location"))


def compute_loss_status(loss_summary: DataFrame) -> DataFrame:
    """Return ``PASS`` if the loss summary is empty. Rows lost from every group go undetected."""
    return loss_summary.agg(verdict(F.count("*") == 0))


def build_scorecard(
    source_count: DataFrame,
    before_count: DataFrame | None,
    after_count: DataFrame,
    loss_summary: DataFrame,
) -> DataFrame:
    """Build the ``metric`` and ``result`` rows for a run.

    The first three arguments are single-row ``record_count`` results for the source and for the
    rebuilds before and after the failure. If ``before_count`` is None, its row is omitted.
    ``loss_summary`` describes the losses after the failure.
    """
    optional_counts = {
        "Original records": source_count,
        "Reconstructed records before failure": before_count,
        "Reconstructed records after failure": after_count,
    }
    counts = {metric: df for metric, df in optional_counts.items() if df is not None}
    labelled_counts = (
        df.withColumn("metric", F.lit(metric)) for metric, df in counts.items()
    )
    metric_exprs = {
        **{
            m: F.sum(F.when(F.col("metric") == m, F.col("record_count")))
            for m in counts
        },
        "Missing records": F.coalesce(F.sum("error_count"), F.lit(0)),
        "Missing location": _loss_locations_expr(),
        "Validation result": verdict(F.count("error_count") == 0),
    }
    metric_structs = (
        make_struct(metric=m, result=expr.cast("string"))
        for m, expr in metric_exprs.items()
    )
    return union_all([loss_summary, *labelled_counts]).select(
        explode_structs(metric_structs)
    )


def _loss_locations_expr() -> Column:
    """Return an aggregate expression that formats a loss summary (one row per piece) as text."""
    entry = F.when(
        F.col(MISSING_PIECE).isNotNull(), F.struct(MISSING_PIECE, "error_count")
    )
    formatted_entries = F.transform(
        F.sort_array(F.collect_list(entry)),
        lambda e: F.concat(
            e[MISSING_PIECE], F.lit(" = "), e["error_count"], F.lit(" records")
        ),
    )
    return F.when(F.count(entry) > 0, F.array_join(formatted_entries, "; ")).otherwise(
        "No missing records"
    )
