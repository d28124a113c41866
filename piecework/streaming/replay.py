"""Replay stored tables through a streaming job for backfills."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from piecework.functions import clock
from piecework.operators.keyed import union_all
from piecework.session import get_shuffle_partitions
from piecework.sources.files import HadoopPath
from piecework.sources.store import Store

# A stream-stream join holds an entire batch in state, so batches are sized per task.
_ROWS_PER_TASK = 1_000_000
_MIN_BATCHES = 2


def replay(
    store: Store,
    tables: Mapping[str, DataFrame],
    arrival_col: str,
    job: Callable[[dict[str, DataFrame]], DataStreamWriter],
    num_batches: int | None = None,
) -> None:
    """Run ``job`` on the tables as file streams, ordered by ``arrival_col``.

    Rows are split into ``num_batches`` roughly equal batches, by default based on the row count.
    Each batch is moved into the job's input directory; the job then resumes from its checkpoint and
    stops once it has caught up. A store supports one backfill: calling this again resumes it.
    """
    spark = store.spark
    replay_dir = HadoopPath(spark, f"{store.root}/_replay")
    if not replay_dir.exists():
        staging_dir = HadoopPath(spark, store.new_folder("_drafts"))
        _write_replay_batches(tables, arrival_col, num_batches, staging_dir.path)
        replay_dir.publish(staging_dir)
    streams = {
        name: spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(f"{replay_dir.path}/inbox/{name}")
        for name, df in tables.items()
    }
    writer = job(streams).trigger(availableNow=True)
    total_batches = int(HadoopPath(spark, f"{replay_dir.path}/deliveries").read_text())
    for batch_index in range(total_batches):
        batch_dirs = {
            n: HadoopPath(spark, f"{replay_dir.path}/outbox/{n}/delivery={batch_index}")
            for n in tables
        }
        pending_dirs = {
            name: batch_dir
            for name, batch_dir in batch_dirs.items()
            if batch_dir.exists()
        }
        for name, batch_dir in pending_dirs.items():
            HadoopPath(spark, f"{replay_dir.path}/inbox/{name}/{batch_index}").publish(
                batch_dir
            )
        # An interrupted run may have partially moved a later batch; the job must only see it whole.
        if pending_dirs or batch_index == total_batches - 1:
            writer.start().awaitTermination()


def get_batch_boundaries(store: Store) -> list[int] | None:
    """Return the only times at which ``replay`` batches end, in ``clock.to_micros`` units."""
    boundaries_file = HadoopPath(store.spark, f"{store.root}/_replay/cuts")
    return json.loads(boundaries_file.read_text()) if boundaries_file.exists() else None


def _write_replay_batches(
    tables: Mapping[str, DataFrame],
    arrival_col: str,
    num_batches: int | None,
    output_dir: str,
) -> None:
    """Write all batches to the ``outbox`` directory in a single pass over each table."""
    arrival_micros = clock.to_micros(F.col(arrival_col))
    times_df = union_all(
        df.select(arrival_micros.alias("time")) for df in tables.values()
    )
    spark = times_df.sparkSession
    if num_batches is None:
        required_batches = math.ceil(
            times_df.count() / _ROWS_PER_TASK / get_shuffle_partitions(spark)
        )
        num_batches = max(required_batches, _MIN_BATCHES)
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = [
        int(quantile)
        for quantile in times_df.approxQuantile(
            "time", probabilities, 0.1 / num_batches
        )
    ]
    batch_index = F.size(
        F.filter(
            F.lit(boundaries).cast("array<long>"),
            lambda boundary: boundary < arrival_micros,
        )
    )
    for name, df in tables.items():
        writer = df.withColumn("delivery", batch_index).write.partitionBy("delivery")
        writer.parquet(f"{output_dir}/outbox/{name}")
        # Seed the input with an empty file so the job creates its tables even if no rows arrive.
        df.limit(0).write.parquet(f"{output_dir}/inbox/{name}")
    HadoopPath(spark, f"{output_dir}/cuts").publish_text(json.dumps(boundaries))
    HadoopPath(spark, f"{output_dir}/deliveries").publish_text(str(num_batches))
