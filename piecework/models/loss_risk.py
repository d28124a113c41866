"""Model a reading's loss probability as a base rate times fragment, location and vehicle factors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piecework.layout import FRAGMENT_COL
from piecework.sources.scratch import broadcast_if_small, materialize
from piecework.sources.store import Snapshot, Store

# Maps each feature column to its factor table, from coarsest to finest granularity.
FACTOR_TABLES = {
    FRAGMENT_COL: "RiskByFragment",
    "location_name": "RiskByPlace",
    "vin": "RiskByVehicle",
}

_BASE_RATE = "base_loss_rate"

# Pseudo-count added to both observed and expected losses to shrink each factor towards 1. Losses
# occur in bursts, so a small sample is a poor predictor of the following weeks.
_PRIOR_LOSSES = 20


def fit(store: Store, training_df: DataFrame) -> Snapshot:
    """Fit the model on rows labeled with ``was_lost`` and save it to the store.

    Each factor is the ratio of observed losses to the losses predicted by the preceding factors.
    """
    counts_df = materialize(
        training_df.groupBy(*FACTOR_TABLES).agg(
            F.count("*").alias("readings"), F.count_if("was_lost").alias("losses")
        )
    )
    totals = counts_df.agg(F.sum("readings"), F.sum("losses")).first()
    total_readings, total_losses = (total or 0 for total in totals)
    expected_losses = F.sum(F.col("readings") * F.col("loss_risk"))
    factor = (
        (F.sum("losses") + _PRIOR_LOSSES) / (expected_losses + _PRIOR_LOSSES)
    ).alias("factor")
    with store.transaction() as txn:
        txn.marks[_BASE_RATE] = (total_losses + 0.5) / (total_readings + 1)
        counts_df = counts_df.withColumn("loss_risk", F.lit(txn.marks[_BASE_RATE]))
        for column, table in FACTOR_TABLES.items():
            txn.replace(table, counts_df.groupBy(column).agg(factor))
            counts_df = _apply_factor(counts_df, txn.read(table), column)
    return txn


def predict(model: Snapshot, readings: DataFrame) -> DataFrame:
    """Add a ``loss_risk`` column to ``readings``. Values unseen in training get a factor of 1."""
    scored_df = readings.withColumn("loss_risk", F.lit(model.marks[_BASE_RATE]))
    for column, table in FACTOR_TABLES.items():
        scored_df = _apply_factor(scored_df, model.read(table), column)
    return scored_df.select(*readings.columns, "loss_risk")


def _apply_factor(df: DataFrame, factors_df: DataFrame, join_key: str) -> DataFrame:
    risk = F.least(F.col("loss_risk") * F.coalesce("factor", F.lit(1.0)), F.lit(1.0))
    joined_df = df.join(broadcast_if_small(factors_df), join_key, "left")
    return joined_df.withColumn("loss_risk", risk).drop("factor")
