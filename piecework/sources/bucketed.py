"""Store pieces as bucketed catalog tables, for read-heavy reconstruction and audit workloads.

Rows with the same join key are co-located in the same bucket number. This costs one shuffle per
column group on write, after which reconstructions and audits run without a shuffle. Unlike
``Store`` tables, these are not versioned and do not support multi-table transactions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piecework.functions.hashing import checksum_agg
from piecework.functions.text import to_folder_label
from piecework.layout import FRAGMENT_COL, Pieces

_FINGERPRINT_PROPERTY = "piecework.content"


def save_bucketed(
    pieces: Pieces, base_dir: str, table_prefix: str, buckets: int
) -> Pieces:
    """Save each column group as the table ``<table_prefix>_<group>`` and return the stored pieces.

    A table written by an earlier call is reused if its fingerprint matches, avoiding the shuffle.
    Otherwise it is recreated under ``base_dir`` and its old files are left in place. A name
    conflict with any other table raises an error. Keys must be unique, as in a validated source,
    because all duplicates of a key hash to the same bucket.
    """
    stored_dfs = {}
    for group, df in pieces:
        spark = df.sparkSession
        table = f"{table_prefix}_{group.name}"
        fingerprint = f"{buckets}:{df.agg(checksum_agg(df.columns)).first()[0]}"
        stored_fingerprint = _get_stored_fingerprint(spark, table)
        if stored_fingerprint != fingerprint or spark.table(table).isEmpty():
            if stored_fingerprint:
                spark.sql(f"DROP TABLE {table}")
            _write_bucketed_table(
                df, table, f"{base_dir}/{group.name}", pieces.layout.piece_key, buckets
            )
            spark.sql(
                f"ALTER TABLE {table} SET TBLPROPERTIES ('{_FINGERPRINT_PROPERTY}' = '{fingerprint}')"
            )
        stored_dfs[group.name] = spark.table(table).select(*df.columns)
    return Pieces(pieces.layout, stored_dfs, colocated=True)


def _get_stored_fingerprint(spark: SparkSession, table: str) -> str | None:
    if not spark.catalog.tableExists(table):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect()).get(
        _FINGERPRINT_PROPERTY
    )


def _write_bucketed_table(
    df: DataFrame, table: str, path: str, key_cols: list[str], buckets: int
) -> None:
    (
        df.repartition(buckets, *key_cols)
        .withColumn("fragment_folder", to_folder_label(F.col(FRAGMENT_COL)))
        .write.partitionBy("fragment_folder")
        .bucketBy(buckets, *key_cols)
        .sortBy(*key_cols)
        .saveAsTable(table, format="parquet", path=path)
    )
