"""A streaming sink that applies each micro-batch to a store in one transaction."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from piecework.sources import scratch
from piecework.sources.store import Store, Transaction


def into_store(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Call ``process_batch`` once per micro-batch. ``name`` identifies the stream within the store.

    Spark replays a batch if the query stopped before checkpointing its completion. The batch ID is
    committed atomically with the batch's changes, so a replayed batch is detected and skipped.
    """
    last_batch_key = f"last_batch:{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().marks.get(last_batch_key, -1):
            # Force evaluation: stateful operators only save their state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch.scope(), store.transaction() as txn:
            process_batch(txn, batch_df)
            txn.marks[last_batch_key] = batch_id

    checkpoint_dir = f"{store.root}/_streams/{name}"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(commit_batch)
