"""Table constraints that Parquet cannot enforce on its own."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from piecework.functions.logic import any_of


@dataclass(frozen=True)
class TableRules:
    """A table's column types, NOT NULL constraints, maximum string lengths and primary key."""

    schema: StructType
    key: tuple[str, ...]
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def null_checks(self) -> dict[str, Column]:
        """Return a predicate per non-nullable column that is true where the value is null."""
        required_cols = (column.name for column in self.schema if not column.nullable)
        return {f"not_null_{name}": F.col(name).isNull() for name in required_cols}

    def length_checks(self) -> dict[str, Column]:
        """Return a predicate per length-limited column that is true where the value is too long.

        Length is measured in code points.
        """
        return {
            f"length_{name}": F.col(name).isNotNull() & (F.length(name) > max_length)
            for name, max_length in self.max_lengths.items()
        }

    def has_null(self) -> Column:
        return any_of(self.null_checks().values())

    def is_too_long(self) -> Column:
        return any_of(self.length_checks().values())

    def is_valid(self) -> Column:
        """Return a predicate that is true where all row-level constraints pass. Never null."""
        return ~(self.has_null() | self.is_too_long())
