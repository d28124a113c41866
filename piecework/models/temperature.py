"""Model engine temperature as a linear regression on speed plus vehicle and location offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piecework import fleet
from piecework.layout import GROUP_COL, Pieces
from piecework.sources.scratch import broadcast_if_small, materialize
from piecework.sources.store import Snapshot, Store

VEHICLE_TERMS_TABLE = "TemperatureByVehicle"
PLACE_TERMS_TABLE = "TemperatureByPlace"

_LINEAR_FIT = "temperature_line"

# Pseudo-count of zero-residual readings that shrinks each offset towards 0.
_PRIOR_READINGS = 2


def _null_if_out_of_range(measure: str) -> Column:
    """Return the measure as a double, or null if it is out of range (a sensor glitch)."""
    return F.when(
        F.col(measure).between(*fleet.VALID_RANGES[measure]),
        F.col(measure).cast("double"),
    )


def _mean_per_reading(column: Column | str) -> Column:
    return F.try_divide(F.sum(column), F.sum("readings"))


def build_features(pieces: Pieces) -> DataFrame:
    """Return speed, location and mean stored temperature for each key with an Operational record.

    Duplicate records are aggregated so that every key has equal weight. ``is_paired`` indicates
    whether the key also has a Diagnostic record.
    """
    return (
        pieces.stacked()
        .groupBy(*pieces.layout.piece_key)
        .agg(
            F.avg(_null_if_out_of_range("speed")).alias("speed"),
            F.max("location_name").alias("location_name"),
            F.avg(_null_if_out_of_range("engine_temp")).alias("stored_temp"),
            F.bool_or(F.col(GROUP_COL) == fleet.DIAGNOSTIC.name).alias("is_paired"),
            F.bool_or(F.col(GROUP_COL) == fleet.OPERATIONAL.name).alias(
                "_is_described"
            ),
        )
        .where("_is_described")
        .drop("_is_described")
    )


def fit(store: Store, readings: DataFrame) -> Snapshot:
    """Fit the model on the output of ``build_features`` and save it to the store.

    The readings are scanned once and aggregated into sums per vehicle and location. The regression
    is fitted on their totals; each offset is then the mean residual of the preceding terms.
    """
    x, y = F.col("speed"), F.col("stored_temp")
    terms = {
        "readings": F.lit(1),
        "x": x,
        "y": y,
        "xx": x * x,
        "xy": x * y,
        "yy": y * y,
    }
    sums_df = materialize(
        readings.dropna(subset=["speed", "stored_temp"])
        .groupBy("vin", "location_name")
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
    )
    linear_fit = _fit_linear_regression(sums_df)
    residual = (
        F.col("y")
        - linear_fit["slope"] * F.col("x")
        - linear_fit["intercept"] * F.col("readings")
    )

    def estimate_offset(residual_sum: Column) -> Column:
        return F.sum(residual_sum) / (F.sum("readings") + _PRIOR_READINGS)

    with store.transaction() as txn:
        txn.marks[_LINEAR_FIT] = linear_fit
        vehicle_terms = sums_df.groupBy("vin").agg(
            estimate_offset(residual).alias("vehicle_offset"),
            _mean_per_reading("x").alias("usual_speed"),
        )
        txn.replace(VEHICLE_TERMS_TABLE, vehicle_terms)
        by_location = sums_df.join(txn.read(VEHICLE_TERMS_TABLE), "vin").groupBy(
            "location_name"
        )
        place_offset = estimate_offset(
            residual - F.col("vehicle_offset") * F.col("readings")
        )
        txn.replace(
            PLACE_TERMS_TABLE, by_location.agg(place_offset.alias("place_offset"))
        )
    return txn


def _fit_linear_regression(sums_df: DataFrame) -> dict[str, float]:
    """Return the least-squares fit with the residual and overall temperature standard deviations."""
    x, y, xx, xy, yy = sums_df.agg(
        *map(_mean_per_reading, ("x", "y", "xx", "xy", "yy"))
    ).first()
    if y is None:
        y = sum(fleet.VALID_RANGES["engine_temp"]) / 2
        x, xx, xy, yy = 0.0, 0.0, 0.0, y * y
    speed_variance = xx - x * x
    covariance = xy - x * y
    temp_variance = yy - y * y
    slope = covariance / speed_variance if speed_variance > 1e-6 else 0.0
    return {
        "slope": slope,
        "intercept": y - slope * x,
        "mean_speed": x,
        "spread": max(temp_variance - slope * covariance, 1.0) ** 0.5,
        "spread_without_speed": max(temp_variance, 1.0) ** 0.5,
    }


def predict(model: Snapshot, readings: DataFrame) -> DataFrame:
    """Add ``predicted_temp`` and its ``spread``, using defaults for null or unseen feature values."""
    linear_fit = model.marks[_LINEAR_FIT]
    speed = F.coalesce(
        _null_if_out_of_range("speed"), "usual_speed", F.lit(linear_fit["mean_speed"])
    )
    offsets = F.coalesce("vehicle_offset", F.lit(0.0)) + F.coalesce(
        "place_offset", F.lit(0.0)
    )
    spread = F.when(
        _null_if_out_of_range("speed").isNull(), linear_fit["spread_without_speed"]
    )
    return (
        readings.join(
            broadcast_if_small(model.read(VEHICLE_TERMS_TABLE)), "vin", "left"
        )
        .join(
            broadcast_if_small(model.read(PLACE_TERMS_TABLE)), "location_name", "left"
        )
        .select(
            *readings.columns,
            (linear_fit["intercept"] + linear_fit["slope"] * speed + offsets).alias(
                "predicted_temp"
            ),
            spread.otherwise(linear_fit["spread"]).alias("spread"),
        )
    )


def suspicion(model: Snapshot, readings: DataFrame, pieces: Pieces) -> DataFrame:
    """Score each stored temperature of ``readings`` by its absolute z-score against the prediction."""
    key = pieces.layout.piece_key
    stored_df = (
        pieces[fleet.DIAGNOSTIC.name].select(*key, "engine_temp").dropna().distinct()
    )
    abs_z_score = F.abs(F.col("engine_temp") - F.col("predicted_temp")) / F.col(
        "spread"
    )
    predictions_df = predict(model, stored_df.join(readings, key))
    return predictions_df.select(*stored_df.columns, abs_z_score.alias("suspicion"))
