"""Approximate checks and models trained on the readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piecework.fleet import LAYOUT
from piecework.functions import clock
from piecework.layout import GROUP_COL, STORED_AT_COL
from piecework.models import growth, loss_risk, temperature
from piecework.operators import estimates, screening
from piecework.operators.audit import is_complete
from piecework.operators.compare import get_expected_rows
from piecework.sources.scratch import materialize
from piecework.sources.store import Store
from piecework.sources.tables import read_input_pieces, read_logs, read_table


def approx_vehicle_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cardinality sketch per piece and day, and use them to estimate distinct vehicles."""
    sketches = estimates.build_daily_sketches(
        read_input_pieces(spark, data_dir), "vin", "ts"
    )
    stored_sketches = Store(spark, output_dir).save("VehicleSketches", sketches)
    counts = estimates.estimate_distinct_counts(stored_sketches)
    return counts.withColumnRenamed("distinct_estimate", "vehicle_estimate")


def approx_orphan_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write Bloom filters of each piece's keys and use them to find nearly all orphans."""
    pieces = read_input_pieces(spark, data_dir)
    grid = screening.BloomFilterGrid.fit(pieces, "ts")
    with Store(spark, output_dir).transaction() as txn:
        txn.marks["key_filter_seconds"] = grid.seconds
        txn.replace("KeyFilterSizes", grid.sizes)
        txn.replace(
            "KeyFilters", screening.build_bloom_filters(pieces, grid), [GROUP_COL]
        )
    return screening.find_orphans_with_bloom_filters(
        pieces, grid, txn.read("KeyFilters")
    )


def estimate_fragment_loss_rates(
    spark: SparkSession, data_dir: str, rate: float = 0.05
) -> DataFrame:
    """Estimate each fragment's fraction of unrecoverable readings from a sample of its keys."""
    source = read_logs(spark, data_dir)
    pieces = read_input_pieces(spark, data_dir)
    return estimates.estimate_loss_rate(source, pieces, rate)


def approx_pair_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag percentiles between column groups, to help choose an alert timeout."""
    pieces = read_input_pieces(spark, data_dir)
    return estimates.compute_arrival_lag_percentiles(
        pieces, STORED_AT_COL, percents=(50, 90, 99)
    )


def approx_heavy_vehicles(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter vehicles that dominate a fragment and would skew any layout."""
    return estimates.find_heavy_hitters(
        read_table(spark, data_dir, "operational_pieces"), "vin", share
    )


def learn_engine_temp(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on complete readings and impute the temperature where the Diagnostic row is missing.

    The model and the predictions are written to separate tables. The source is only used to show
    the ground truth next to each prediction.
    """
    store = Store(spark, output_dir)
    features = materialize(
        temperature.build_features(read_input_pieces(spark, data_dir))
    )
    model = temperature.fit(store, features)
    predictions = temperature.predict(model, features.where("NOT is_paired"))
    stored_predictions = store.save(
        "TemperatureEstimates", predictions.select(*LAYOUT.piece_key, "predicted_temp")
    )
    return _with_source_temp(stored_predictions, read_logs(spark, data_dir))


def learn_suspect_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute anomaly scores for stored temperatures to detect silent data corruption.

    The source is only used to show the ground truth next to each score.
    """
    pieces = read_input_pieces(spark, data_dir)
    features = materialize(temperature.build_features(pieces).where("is_paired"))
    model = temperature.fit(Store(spark, output_dir), features)
    scores = temperature.suspicion(model, features, pieces)
    return _with_source_temp(scores, read_logs(spark, data_dir))


def train_loss_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2025, 3, 24),
) -> DataFrame:
    """Train a loss risk model on readings before the cutoff and score the remaining readings."""
    source = read_logs(spark, data_dir)
    pieces = read_input_pieces(spark, data_dir)
    is_before_cutoff = F.col("ts") < clock.timestamp_ntz_lit(cutoff)
    train_df, test_df = (
        get_expected_rows(
            source.where(period_filter), pieces.where(period_filter)
        ).withColumn("was_lost", ~is_complete(LAYOUT))
        for period_filter in (is_before_cutoff, ~is_before_cutoff)
    )
    model = loss_risk.fit(Store(spark, output_dir), train_df)
    return loss_risk.predict(model, test_df).select(
        *LAYOUT.key, "was_lost", "loss_risk"
    )


def forecast_fragment_growth(
    spark: SparkSession, data_dir: str, days: int = 14
) -> DataFrame:
    """Forecast daily ingested rows per fragment to show which will need splitting first."""
    return growth.forecast_daily_rows(read_logs(spark, data_dir), LAYOUT, "ts", days)


def _with_source_temp(rows: DataFrame, source: DataFrame) -> DataFrame:
    ground_truth = source.select(*LAYOUT.key, F.col("engine_temp").alias("source_temp"))
    return rows.join(ground_truth, list(LAYOUT.key), "left").select(
        *rows.columns, "source_temp"
    )
