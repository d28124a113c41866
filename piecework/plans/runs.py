"""End-to-end jobs: load, fragment, reconstruct, delete, audit and score."""

from __future__ import annotations

import logging
from dataclasses import replace
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from piecework.fleet import LAYOUT, OPERATIONAL, TABLE_RULES
from piecework.functions.hashing import DEFAULT_SEED
from piecework.operators.constraints import ConstraintError, enforce_constraints
from piecework.operators.fragment import split
from piecework.session import get_shuffle_partitions
from piecework.sources.bucketed import save_bucketed
from piecework.sources.generator import generate_readings, build_scaled_layout
from piecework.sources.store import Snapshot, Store
from piecework.sources.tables import read_logs, resolve_row_count
from piecework.workflows import drill
from piecework.workflows.auditing import REPORT, audit_and_score
from piecework.workflows.loading import COUNTS, split_and_store

DEFAULT_FAULT = drill.FaultSpec(fragment="H3", group=OPERATIONAL.name, rows=30)

_log = logging.getLogger(__name__)


def full_run_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full data-loss drill on the source table and return its scorecard.

    The drill deliberately deletes 30 rows from ``H3_Operational``, so a working audit reports
    ``FAIL`` with 30 missing records for that piece.
    """
    return drill.build_drill_scorecard(_run_default_drill(spark, data_dir, output_dir))


def generated_run_scorecard(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    size: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the drill on synthetic readings as a cluster acceptance test.

    Key ranges are scaled to ``size``, which defaults to the source table's row count.
    """
    size = resolve_row_count(spark, data_dir, size)
    snapshot = drill.run_drill(
        Store(spark, output_dir),
        generate_readings(spark, size, seed),
        TABLE_RULES,
        build_scaled_layout(size),
        replace(DEFAULT_FAULT, seed=seed),
        keep_source=True,
    )
    return drill.build_drill_scorecard(snapshot)


def scorecard_intact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fragment the source for production use (no fault injection) and audit the stored pieces."""
    store = Store(spark, output_dir)
    return drill.split_and_audit(store, read_logs(spark, data_dir), TABLE_RULES, LAYOUT)


def scorecard_colocated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_prefix: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Fragment the source into bucketed catalog tables and audit them with shuffle-free joins.

    ``table_prefix`` defaults to a name derived from ``output_dir`` (or ``data_dir`` if unset), so
    reruns reuse the same tables. ``buckets`` defaults to the number of shuffle partitions.
    """
    store = Store(spark, output_dir)
    source_df = read_logs(spark, data_dir)
    enforce_constraints(source_df, TABLE_RULES)
    pieces = save_bucketed(
        split(source_df, LAYOUT),
        store.new_folder("bucketed"),
        table_prefix
        or f"readings_{sha256((output_dir or data_dir).encode()).hexdigest()[:16]}",
        buckets or get_shuffle_partitions(spark),
    )
    return audit_and_score(store, source_df, pieces)


def load_and_fragment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the source and its pieces, and return source, fragment and piece row counts.

    A single constraint violation rejects the entire load and leaves all tables empty.
    """
    source_df = read_logs(spark, data_dir)
    try:
        enforce_constraints(source_df, TABLE_RULES)
    except ConstraintError as error:
        _log.error("the load is rejected: %s", error)
        source_df = source_df.limit(0)
    with Store(spark, output_dir).transaction(from_empty=True) as txn:
        split_and_store(txn, source_df, LAYOUT, keep_source=True)
    return txn.read(COUNTS)


def delete_rebuild_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the drill and return its orphan report, which lists exactly the deleted keys."""
    return (
        _run_default_drill(spark, data_dir, output_dir)
        .read(REPORT)
        .orderBy(*LAYOUT.piece_key)
    )


def reconstruct_after_loss(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the drill and return the rows that can still be reconstructed after the deletion."""
    return _run_default_drill(spark, data_dir, output_dir).read(drill.REBUILT_AFTER)


def deletion_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run only the drill's deletion and return the piece's deleted and remaining row counts."""
    source_df = read_logs(spark, data_dir)
    return drill.run_deletion_only(
        Store(spark, output_dir), source_df, TABLE_RULES, LAYOUT, DEFAULT_FAULT
    )


def resume_stopped_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted drill and report which attempt completed each table.

    If the output directory has no drill, one is first run through the ``prepare`` step, which
    selects and backs up the rows to delete.
    """
    store = Store(spark, output_dir)
    if not drill.has_drill(store):
        source_df = read_logs(spark, data_dir)
        drill.run_drill(
            store, source_df, TABLE_RULES, LAYOUT, DEFAULT_FAULT, stop_after="prepare"
        )
    return drill.get_drill_progress(
        drill.resume_drill(Store(spark, store.root), LAYOUT)
    )


def _run_default_drill(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Snapshot:
    source_df = read_logs(spark, data_dir)
    return drill.run_drill(
        Store(spark, output_dir), source_df, TABLE_RULES, LAYOUT, DEFAULT_FAULT
    )
