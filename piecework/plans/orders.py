"""Jobs that apply the operators to orders (numeric key, three column groups) and line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piecework.layout import FRAGMENT_COL, ColumnGroup, Layout, Pieces
from piecework.operators.constraints import find_key_violations
from piecework.operators.fragment import (
    compute_equal_width_ranges,
    assign_parent_fragment,
    split,
)
from piecework.operators.keyed import tally
from piecework.operators.rebuild import rebuild
from piecework.sources.pieces import save_pieces
from piecework.sources.store import Store
from piecework.sources.tables import read_table

ORDER_GROUPS = (
    ColumnGroup("Customer", ("o_custkey",)),
    ColumnGroup("Status", ("o_orderstatus", "o_orderpriority")),
    ColumnGroup("Amount", ("o_totalprice", "o_orderdate")),
)


def split_orders(orders: DataFrame, parts: int = 4) -> Pieces:
    """Split orders into three column groups and ``parts`` equal-width key ranges."""
    ranges = compute_equal_width_ranges(orders, "o_orderkey", parts)
    return split(
        orders, Layout(tuple(orders.columns), ("o_orderkey",), ranges, ORDER_GROUPS)
    )


def round_trip_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the orders as twelve pieces and losslessly rebuild the table from them."""
    pieces = split_orders(read_table(spark, data_dir, "orders"))
    return rebuild(save_pieces(Store(spark, output_dir), pieces), with_fragment=True)


def fragment_lineitem_by_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write orders and their line items co-partitioned by order year; count both per fragment."""
    year_fragment = F.coalesce(
        F.concat(F.lit("Y"), F.year("o_orderdate")), F.lit("undated")
    )
    orders = read_table(spark, data_dir, "orders").withColumn(
        FRAGMENT_COL, year_fragment
    )
    line_items = read_table(spark, data_dir, "lineitem")
    foreign_key = {"l_orderkey": "o_orderkey"}
    with Store(spark, output_dir).transaction() as txn:
        txn.replace("Orders", orders, partition_by=[FRAGMENT_COL])
        txn.replace(
            "Lines",
            assign_parent_fragment(line_items, orders, foreign_key),
            partition_by=[FRAGMENT_COL],
        )
    stored_tables = {
        "orders": txn.read("Orders"),
        "lines": txn.read("Lines").withColumnsRenamed(foreign_key),
    }
    return (
        tally(stored_tables, [FRAGMENT_COL, "o_orderkey"])
        .groupBy(FRAGMENT_COL)
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("lines").alias("line_count"),
            F.count_if(F.col("lines") == 0).alias("childless_count"),
        )
    )


def find_lineitem_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations of the (order key, line number) key that make splitting on it unsafe."""
    return find_key_violations(
        read_table(spark, data_dir, "lineitem"), ["l_orderkey", "l_linenumber"]
    )
