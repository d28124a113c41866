"""Jobs that fragment the source table, reconstruct it from its pieces and sample it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piecework.fleet import LAYOUT
from piecework.functions.hashing import DEFAULT_SEED
from piecework.layout import FRAGMENT_COL, GROUP_COL, STORED_AT_COL, piece_name
from piecework.operators import fragment, sampling
from piecework.operators.keyed import union_all
from piecework.operators.rebuild import rebuild_fragment, rebuild_skew_safe
from piecework.sources.piece_tables import read_piece_tables, write_piece_tables
from piecework.sources.pieces import save_pieces
from piecework.sources.store import Store
from piecework.sources.tables import read_input_pieces, read_logs


def fragment_horizontal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the readings range-partitioned by VIN, dropping those outside every range."""
    fragments = fragment.split_by_key_range(read_logs(spark, data_dir), LAYOUT)
    return Store(spark, output_dir).save(
        "Fragments", fragments, partition_by=[FRAGMENT_COL]
    )


def fragment_vertical(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full source as column groups that each include the key, and return their union."""
    groups = fragment.split_columns(read_logs(spark, data_dir), LAYOUT)
    with Store(spark, output_dir).transaction() as txn:
        for name, df in groups.items():
            txn.replace(f"{name}Columns", df)
    stored_dfs = (
        txn.read(f"{name}Columns").withColumn(GROUP_COL, F.lit(name)) for name in groups
    )
    return union_all(stored_dfs).select(GROUP_COL, *LAYOUT.columns)


def fragment_hybrid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the source split by both key range and column group, and return all pieces."""
    pieces = fragment.split(read_logs(spark, data_dir), LAYOUT)
    stored_pieces = save_pieces(Store(spark, output_dir), pieces)
    return stored_pieces.stacked().select(piece_name(), *LAYOUT.columns)


def count_hybrid_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in every stored piece, including empty pieces."""
    return fragment.count_rows_per_piece(read_input_pieces(spark, data_dir))


def union_fragments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each piece to a separate table, then union the tables, tagging rows by origin."""
    store = Store(spark, output_dir)

    def round_trip_piece_tables(df: DataFrame) -> DataFrame:
        tables_dir = store.new_folder("piece_tables")
        write_piece_tables(df, tables_dir, LAYOUT.fragment_names)
        return read_piece_tables(spark, tables_dir, df.drop(FRAGMENT_COL).schema)

    pieces = read_input_pieces(spark, data_dir).map(lambda df: df.drop(STORED_AT_COL))
    return pieces.map(round_trip_piece_tables).stacked()


def reconstruct_vertical(
    spark: SparkSession, data_dir: str, fragment_name: str = "H3"
) -> DataFrame:
    """Rebuild one fragment by joining its two pieces."""
    return rebuild_fragment(read_input_pieces(spark, data_dir), fragment_name)


def reconstruct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full table from the stored pieces, dropping orphan rows."""
    return rebuild_skew_safe(read_input_pieces(spark, data_dir))


def sample_exact(
    spark: SparkSession, data_dir: str, size: int = 30, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of exactly ``size`` readings."""
    return sampling.sample_exact(read_logs(spark, data_dir), LAYOUT.key, size, seed)


def sample_per_fragment(
    spark: SparkSession, data_dir: str, percent: int = 1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample an exact percentage of each fragment for spot checks, with no cap on sample size."""
    fragments = fragment.split_by_key_range(read_logs(spark, data_dir), LAYOUT)
    return sampling.sample_percent(fragments, FRAGMENT_COL, LAYOUT.key, percent, seed)
