"""Horizontal and vertical partitioning of a table.

A *fragment* is a range partition on the first key column. A *group* is a set of columns stored
with a copy of the key. A *piece* is one group of one fragment, such as ``H3_Operational``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FRAGMENT_COL = "fragment_name"
GROUP_COL = "column_group"
PIECE_COL = "piece_name"
STORED_AT_COL = "stored_at"


@dataclass(frozen=True)
class KeyRange:
    """A named key range with inclusive bounds. The range is empty if ``low > high``."""

    name: str
    low: str | int
    high: str | int


@dataclass(frozen=True)
class ColumnGroup:
    """Columns that are stored together. If set, ``caption`` replaces their names in reports."""

    name: str
    columns: tuple[str, ...]
    caption: str | None = None

    @property
    def count_column(self) -> str:
        """The name of this group's row count column in results with one count per group."""
        return f"{self.name.lower()}_rows"


def sort_key_ranges(ranges: Iterable[KeyRange]) -> list[KeyRange]:
    """Return the non-empty ranges, sorted by lower bound."""
    return sorted((r for r in ranges if r.low <= r.high), key=lambda r: r.low)


def find_first_overlap(ranges: Iterable[KeyRange]) -> tuple[KeyRange, KeyRange] | None:
    """Return the first pair of overlapping ranges, or None if all are disjoint."""
    return next(
        ((a, b) for a, b in pairwise(sort_key_ranges(ranges)) if b.low <= a.high), None
    )


@dataclass(frozen=True)
class Layout:
    """Disjoint ranges of ``key[0]``, and groups that cover each non-key column exactly once.

    If the key has a ``time`` column, stored pieces are also partitioned by day.
    """

    columns: tuple[str, ...]
    key: tuple[str, ...]
    ranges: tuple[KeyRange, ...]
    groups: tuple[ColumnGroup, ...]
    time: str | None = None

    def __post_init__(self) -> None:
        if not self.key or not set(self.key) <= set(self.columns):
            raise ValueError(
                f"the key {self.key} must be made of the columns {self.columns}"
            )
        if self.time and self.time not in self.key:
            raise ValueError(
                f"the time column {self.time} must be part of the key {self.key}"
            )
        if len(set(self.fragment_names)) < len(self.ranges):
            raise ValueError(f"fragment names repeat: {self.fragment_names}")
        if overlap := find_first_overlap(self.ranges):
            raise ValueError(
                f"the ranges {overlap[0].name} and {overlap[1].name} overlap"
            )
        names = [group.name.lower() for group in self.groups]
        if (
            not names
            or len(set(names)) < len(names)
            or not all(map(str.isidentifier, names))
        ):
            raise ValueError(f"group names must be distinct identifiers: {names}")
        if not all(group.columns for group in self.groups):
            raise ValueError("every group needs at least one column")
        grouped_columns = [column for group in self.groups for column in group.columns]
        if sorted(grouped_columns) != sorted(self.measures):
            raise ValueError(
                f"each of {self.measures} must be in exactly one group: {grouped_columns}"
            )

    @property
    def range_column(self) -> str:
        return self.key[0]

    @property
    def measures(self) -> list[str]:
        """The non-key columns, in schema order."""
        return [column for column in self.columns if column not in self.key]

    @property
    def fragment_names(self) -> list[str]:
        return [key_range.name for key_range in self.ranges]

    @property
    def group_names(self) -> list[str]:
        return [group.name for group in self.groups]

    @property
    def piece_key(self) -> list[str]:
        """The join key between pieces of the same fragment."""
        return [FRAGMENT_COL, *self.key]

    def columns_of(self, group: ColumnGroup) -> list[str]:
        """Return the key columns and the group's columns, in schema order."""
        return [column for column in self.columns if column in self.key + group.columns]


@dataclass(frozen=True)
class Pieces:
    """The pieces of a table: one DataFrame per group name, each with a ``fragment_name`` column.

    Keeping a group's fragments in one DataFrame makes the query plan size independent of the
    number of fragments. Rows are not validated: they may be duplicated or in the wrong fragment.
    ``colocated`` means the groups are bucketed identically and can be joined without a shuffle.
    """

    layout: Layout
    frames: Mapping[str, DataFrame]
    colocated: bool = False

    def __getitem__(self, group_name: str) -> DataFrame:
        return self.frames[group_name]

    def __iter__(self) -> Iterator[tuple[ColumnGroup, DataFrame]]:
        return ((group, self.frames[group.name]) for group in self.layout.groups)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Pieces:
        """Apply ``transform`` to each group's DataFrame."""
        return Pieces(self.layout, {group.name: transform(df) for group, df in self})

    def where(self, condition: Column) -> Pieces:
        return self.map(lambda df: df.where(condition))

    def stacked(self, *extra_columns: str) -> DataFrame:
        """Union all groups, tagging rows with ``column_group``. Other groups' columns are null."""
        tagged_dfs = (df.withColumn(GROUP_COL, F.lit(group.name)) for group, df in self)
        union_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
        )
        return union_df.select(
            GROUP_COL, FRAGMENT_COL, *self.layout.columns, *extra_columns
        )

    def stacked_whole(self) -> DataFrame:
        """Union all groups like ``stacked``, keeping every extra column, such as ``stored_at``."""
        column_names = dict.fromkeys(name for _, df in self for name in df.columns)
        return self.stacked(
            *(
                name
                for name in column_names
                if name not in (FRAGMENT_COL, *self.layout.columns)
            )
        )


def piece_name(group: Column | None = None) -> Column:
    """Return ``<fragment_name>_<group>``. ``group`` defaults to the ``column_group`` column."""
    suffix = F.col(GROUP_COL) if group is None else group
    return F.concat(F.col(FRAGMENT_COL), F.lit("_"), suffix).alias(PIECE_COL)
