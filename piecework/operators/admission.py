"""Validate and classify incoming rows and batches before loading them into a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piecework.operators.contests import (
    BATCH_ID_COL,
    CLAIMS_PER_TASK,
    resolve_batch_conflicts,
)
from piecework.operators.keyed import (
    flag_existing_keys,
    last_per_key,
    skew_safe_join,
    tally,
    union_all,
)
from piecework.rules import TableRules
from piecework.sources.scratch import broadcast_if_small, materialize
from piecework.sources.sieve import semi_join_keys


def find_invalid_rows(df: DataFrame, rules: TableRules) -> DataFrame:
    """Return the rows that fail validation, with ``outcome`` set to ``null_value`` or ``too_long``."""
    reject_reason = F.when(rules.has_null(), "null_value").otherwise("too_long")
    return df.where(~rules.is_valid()).withColumn("outcome", reject_reason)


def classify_rows(
    df: DataFrame, target_df: DataFrame, rules: TableRules, order_by: Sequence[str]
) -> DataFrame:
    """Label each row with the first ``outcome`` that applies. ``order_by`` must be unique per row.

    The outcomes are ``null_value``, ``too_long``, ``stored_key``, ``repeated_key`` (an earlier
    valid row has the same key) and ``loaded``.
    """
    key = list(rules.key)
    position = F.struct(*order_by)
    first_positions = materialize(
        df.where(rules.is_valid()).groupBy(*key).agg(F.min(position).alias("_first"))
    )
    outcome = (
        F.when(F.col("_is_stored"), "stored_key")
        .when(position != F.col("_first"), "repeated_key")
        .otherwise("loaded")
    )
    flagged_keys = flag_existing_keys(first_positions, target_df, key, "_is_stored")
    valid_df = skew_safe_join(df.where(rules.is_valid()), flagged_keys, key)
    return find_invalid_rows(df, rules).union(valid_df.select(*df.columns, outcome))


def classify_upserts(
    df: DataFrame, target_df: DataFrame, rules: TableRules, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest valid row per key by ``order_by``, excluding rows that match the target.

    ``merge_action`` is ``inserted`` for a new key and ``updated`` for an existing key whose values
    changed.
    """
    key = list(rules.key)
    latest_df = materialize(last_per_key(df.where(rules.is_valid()), key, order_by))
    existing_df = semi_join_keys(target_df, latest_df.select(*key)).select(
        *key, F.struct(*rules.columns).alias("_stored")
    )
    action = F.when(F.col("_stored").isNull(), "inserted").otherwise("updated")
    return (
        latest_df.join(existing_df, key, "left")
        .where(~F.col("_stored").eqNullSafe(F.struct(*rules.columns)))
        .select(*rules.columns, action.alias("merge_action"))
    )


def classify_batches(
    df: DataFrame,
    target_df: DataFrame,
    rules: TableRules,
    claims_per_task: int = CLAIMS_PER_TASK,
) -> DataFrame:
    """Return each batch's ``row_count`` and ``outcome`` if loaded atomically in ``batch_id`` order.

    The outcome is ``invalid`` if any row is invalid, ``repeated_key`` if the batch has duplicate
    keys, ``stored_key`` if one of its keys exists in the target or in an earlier accepted batch,
    and ``accepted`` otherwise.
    """
    key = list(rules.key)
    existing_df = target_df.join(df.select(*key), key, "left_semi")
    conflicting_keys = (
        tally({"_offers": df, "_stored": existing_df}, key)
        .where(F.col("_offers") + F.col("_stored") > 1)
        .select(*key, "_stored", F.monotonically_increasing_id().alias("contest"))
    )
    batch_conflicts = materialize(
        skew_safe_join(df, conflicting_keys, key)
        .groupBy(BATCH_ID_COL, "contest", "_stored")
        .count()
    )
    reject_reason = (
        F.when(~F.bool_and("_is_valid"), "invalid")
        .when(F.max("count") > 1, "repeated_key")
        .when(F.max("_stored") > 0, "stored_key")
    )
    batches = materialize(
        union_all(
            [
                df.select(BATCH_ID_COL, rules.is_valid().alias("_is_valid")),
                batch_conflicts,
            ]
        )
        .groupBy(BATCH_ID_COL)
        .agg(
            F.count("_is_valid").alias("row_count"),
            F.count("contest").alias("_contests"),
            reject_reason.alias("_fault"),
        )
    )
    eligible_batches = broadcast_if_small(batches).where(F.col("_fault").isNull())
    eligible_conflicts = materialize(
        batch_conflicts.join(eligible_batches, BATCH_ID_COL, "left_semi").select(
            BATCH_ID_COL, "contest"
        )
    )
    winning_batches = resolve_batch_conflicts(
        eligible_conflicts, claims_per_task
    ).withColumn("_won", F.lit(True))
    passes_conflict_check = (F.col("_contests") == 0) | F.col("_won")
    outcome = F.coalesce(
        "_fault", F.when(passes_conflict_check, "accepted").otherwise("stored_key")
    )
    return batches.join(winning_batches, BATCH_ID_COL, "left").select(
        BATCH_ID_COL, "row_count", outcome.alias("outcome")
    )
