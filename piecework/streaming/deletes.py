"""Streaming job that applies deletion requests as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from piecework.layout import Layout
from piecework.operators.keyed import anti_join_large_table
from piecework.sources.store import Store, Transaction
from piecework.streaming.sink import into_store
from piecework.workflows.deletion import RECEIPTS, apply_deletion_requests


def apply_deletes(
    requests_df: DataFrame, store: Store, layout: Layout
) -> DataStreamWriter:
    """Delete from the stored pieces and write receipts, skipping requests that already have one."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        if RECEIPTS in txn:
            batch_df = anti_join_large_table(
                batch_df, txn.read(RECEIPTS), ["request_id"]
            )
        apply_deletion_requests(txn, layout, batch_df)

    return into_store(requests_df, store, "apply_deletes", process_batch)
