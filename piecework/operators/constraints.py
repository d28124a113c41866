"""Validation of not-null, length and key constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piecework.functions.logic import any_of
from piecework.operators.keyed import flag_existing_keys
from piecework.rules import TableRules
from piecework.sources.scratch import materialize


class ConstraintError(ValueError):
    """Raised when rows violate table constraints. ``violations`` holds the count per constraint."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(f"rows break the table's rules: {dict(violations)}")
        self.violations = violations


def count_violations(
    df: DataFrame, rules: TableRules, stored: DataFrame | None = None
) -> DataFrame:
    """Return ``constraint_name`` and ``violation_count`` for each constraint, including zero counts.

    ``repeated_key`` counts the duplicates after the first row of each key. If ``stored`` is given,
    an additional ``stored_key`` constraint counts the rows whose key already exists in that table.
    """
    row_checks = {**rules.null_checks(), **rules.length_checks()}
    key_counts = (
        df.dropna(subset=rules.key).groupBy(*rules.key).agg(F.count("*").alias("_rows"))
    )
    key_aggs = {"repeated_key": F.sum(F.col("_rows") - 1)}
    if stored is not None:
        key_counts = flag_existing_keys(
            materialize(key_counts), stored, rules.key, "_is_stored"
        )
        key_aggs["stored_key"] = F.sum(F.when(F.col("_is_stored"), F.col("_rows")))
    key_violations = _unpivot_violation_counts(key_counts, key_aggs)
    if not row_checks:
        return key_violations
    row_aggs = {
        name: F.count_if(is_violated) for name, is_violated in row_checks.items()
    }
    return _unpivot_violation_counts(df, row_aggs).union(key_violations)


def _unpivot_violation_counts(
    df: DataFrame, count_aggs: Mapping[str, Column]
) -> DataFrame:
    totals = df.agg(
        *(F.coalesce(count, F.lit(0)).alias(name) for name, count in count_aggs.items())
    )
    return totals.unpivot([], list(count_aggs), "constraint_name", "violation_count")


def enforce_constraints(
    df: DataFrame, rules: TableRules, stored: DataFrame | None = None
) -> None:
    """Raise ``ConstraintError`` if any row violates a constraint."""
    violations = (
        count_violations(df, rules, stored)
        .where(F.col("violation_count") > 0)
        .collect()
    )
    if violations:
        raise ConstraintError(dict(violations))


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the values of a candidate key that contain a null or are duplicated.

    ``row_count`` is the number of rows with that value, and ``version_count`` the number of
    distinct rows among them.
    """
    has_null = any_of(F.col(name).isNull() for name in key)
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return (
        distinct_rows.groupBy(*key)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("version_count"))
        .where(has_null | (F.col("row_count") > 1))
        .select(
            *key,
            F.when(has_null, "null_key").otherwise("repeated_key").alias("violation"),
            "row_count",
            "version_count",
        )
    )


def profile_value_ranges(
    df: DataFrame, by: Sequence[str], valid_ranges: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Compute row, null and out-of-range counts plus min, max and mean per group and measure."""

    def build_profile(name: str) -> Column:
        value, (low, high) = F.col(name), valid_ranges[name]
        return F.struct(
            F.lit(name).alias("measure_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(value < low).alias("below_count"),
            F.count_if(value > high).alias("above_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
        )

    profiles = df.groupBy(*by).agg(
        F.array(*map(build_profile, valid_ranges)).alias("_profiles")
    )
    return profiles.select(*by, F.inline("_profiles"))
