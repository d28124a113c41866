"""Conflict resolution for batches that write the same keys.

A *claim* pairs a ``batch_id`` with a ``contest``, the numeric ID of a key that the batch writes.
Batches are processed in ascending order, and a batch is accepted if it shares no key with an
earlier accepted batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piecework.operators.graph import connected_components
from piecework.operators.keyed import skew_safe_join, tally, union_all
from piecework.operators.ordering import add_running_totals
from piecework.sources.scratch import materialize, row_count

BATCH_ID_COL = "batch_id"
CLAIMS_PER_TASK = 1_000_000


def resolve_batch_conflicts(
    claims: DataFrame, claims_per_task: int = CLAIMS_PER_TASK
) -> DataFrame:
    """Return the IDs of the accepted batches. ``claims`` must be materialized and distinct.

    Joins resolve nearly all batches: those with no earlier conflict are accepted, and those that
    conflict with them are rejected. The rest form dependency chains in which each outcome depends
    on the previous one. Chains are processed in parallel, and a chain too long for one task is
    split into chunks that are each read once.
    """
    earliest, unresolved = _resolve_earliest_batches(claims)
    if row_count(claims) > claims_per_task:
        claims = unresolved = materialize(unresolved)
    if row_count(claims) <= claims_per_task:
        return earliest.union(
            _resolve_sequentially(unresolved.withColumn("chain", F.lit(0)))
        )

    chunks = _split_into_chunks(unresolved, claims_per_task)
    accepted = [earliest]
    taken_keys = chunks.select("contest", "last_stretch").limit(0)
    for (chunk_id,) in sorted(chunks.select("stretch").distinct().collect()):
        chunk = materialize(
            _drop_conflicting_batches(
                chunks.where(F.col("stretch") == chunk_id), taken_keys
            )
        )
        earliest, unresolved = _resolve_earliest_batches(chunk)
        accepted.append(materialize(earliest.union(_resolve_sequentially(unresolved))))
        new_keys = chunk.join(accepted[-1], BATCH_ID_COL, "left_semi").select(
            *taken_keys.columns
        )
        taken_keys = materialize(
            taken_keys.union(new_keys).where(F.col("last_stretch") > chunk_id)
        )
    return union_all(accepted)


def _first_batch_per_conflict(claims: DataFrame) -> DataFrame:
    return claims.groupBy("contest").agg(F.min(BATCH_ID_COL).alias(BATCH_ID_COL))


def _resolve_earliest_batches(claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the batches that are earliest for all their keys, and the claims still unresolved."""
    counts = tally(
        {"claimed": claims, "led": _first_batch_per_conflict(claims)}, [BATCH_ID_COL]
    )
    earliest = counts.where(F.col("claimed") == F.col("led")).select(BATCH_ID_COL)
    return earliest, _drop_conflicting_batches(
        claims, claims.join(earliest, BATCH_ID_COL, "left_semi")
    )


def _drop_conflicting_batches(claims: DataFrame, taken_keys: DataFrame) -> DataFrame:
    conflicts = claims.join(taken_keys.select("contest"), "contest", "left_semi")
    return claims.join(conflicts.select(BATCH_ID_COL), BATCH_ID_COL, "left_anti")


def _split_into_chunks(claims: DataFrame, claims_per_task: int) -> DataFrame:
    """Add each claim's ``chain``, its chunk (``stretch``) and its key's last chunk (``last_stretch``).

    A batch is assigned to the chunk in which it ends. A batch larger than a chunk is therefore the
    first in its chunk, where it has no earlier conflict and never has to fit into a single task.
    """
    first_batches = _first_batch_per_conflict(claims).withColumnRenamed(
        BATCH_ID_COL, "b"
    )
    conflict_edges = skew_safe_join(
        claims, first_batches, ["contest"]
    ).withColumnRenamed(BATCH_ID_COL, "a")
    chains = connected_components(conflict_edges).toDF(BATCH_ID_COL, "chain")
    batch_sizes = claims.groupBy(BATCH_ID_COL).count().join(chains, BATCH_ID_COL)
    offsets = materialize(
        add_running_totals(
            batch_sizes, ["chain", BATCH_ID_COL], {"end": F.col("count")}
        )
    )
    chain_starts = offsets.groupBy("chain").agg(
        F.min(F.col("end") - F.col("count")).alias("start")
    )
    chunk_id = F.expr(f"(end - start - 1) div {claims_per_task}").alias("stretch")
    batch_chunks = skew_safe_join(offsets, chain_starts, ["chain"]).select(
        BATCH_ID_COL, "chain", chunk_id
    )
    chunked = skew_safe_join(claims, batch_chunks, [BATCH_ID_COL])
    last_chunks = chunked.groupBy("contest").agg(F.max("stretch").alias("last_stretch"))
    # Sort by chunk so that each pass can skip the other chunks using Parquet statistics.
    return materialize(
        skew_safe_join(chunked, last_chunks, ["contest"]).orderBy(
            "stretch", BATCH_ID_COL, "contest"
        )
    )


def _resolve_sequentially(claims: DataFrame) -> DataFrame:
    """Return the accepted batches of bounded-length chains by processing their batches in order."""

    def filter_accepted(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        taken_keys: set[int] = set()
        for record_batch in record_batches:
            accepted_mask = []
            for key_ids in record_batch["contests"].to_pylist():
                accepted_mask.append(taken_keys.isdisjoint(key_ids))
                if accepted_mask[-1]:
                    taken_keys.update(key_ids)
            yield record_batch.select(["batch_id"]).filter(
                pa.array(accepted_mask, pa.bool_())
            )

    return (
        claims.repartition("chain")
        .groupBy("chain", BATCH_ID_COL)
        .agg(F.collect_list("contest").alias("contests"))
        .sortWithinPartitions(BATCH_ID_COL)
        .mapInArrow(filter_accepted, claims.select(BATCH_ID_COL).schema)
    )
