"""Partition keyed tables by row and column on Spark, reconstruct them and audit data loss."""

from piecework.layout import ColumnGroup, KeyRange, Layout, Pieces
from piecework.rules import TableRules
from piecework.sources.store import Store

__all__ = ["ColumnGroup", "KeyRange", "Layout", "Pieces", "Store", "TableRules"]
