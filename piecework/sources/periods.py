"""Time-based partitioning, so that updates and lookups touch only the relevant partitions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piecework.sources.scratch import collect_aggregates

MIN_PARTITION_ROWS = 25_000
MAX_PARTITIONS = 4_000


@dataclass(frozen=True)
class TimePartitioning:
    """Partitioning on the timestamp ``column``, with each partition spanning ``days`` days."""

    column: str
    days: int = 1

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, other_partition_cols: Sequence[str] = ()
    ) -> TimePartitioning:
        """Choose daily partitions for ``df``, or wider ones if they would be too small or too many.

        ``other_partition_cols`` lists the table's remaining partition columns.
        """
        num_rows, num_days, num_other_partitions = collect_aggregates(
            df.select(column, *other_partition_cols),
            F.count("*"),
            F.approx_count_distinct(F.col(column).cast("date")),
            F.approx_count_distinct(F.xxhash64(F.lit(0), *other_partition_cols)),
        )
        target_partitions = min(num_rows // MIN_PARTITION_ROWS, MAX_PARTITIONS)
        return cls(
            column,
            math.ceil(
                num_days / max(target_partitions // max(num_other_partitions, 1), 1)
            )
            or 1,
        )

    def first_day(self) -> Column:
        """Return the start date of each row's time partition."""
        day = F.col(self.column).cast("date")
        return F.date_sub(day, F.pmod(F.unix_date(day), F.lit(self.days)))
