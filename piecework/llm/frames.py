"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from piecework.llm.arrays import run_start_mask
from piecework.session import get_shuffle_partitions
from piecework.sources.scratch import is_broadcastable, materialize, row_count

# Process text in slices of about this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 256

ColumnBatch = Mapping[str, Any]


def quoted(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def iter_text_slices(
    sizes: np.ndarray, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into slices of about ``slice_bytes`` without splitting any text."""
    cumulative_bytes = np.cumsum(sizes + _ROW_OVERHEAD_BYTES)
    boundaries = [
        *np.flatnonzero(run_start_mask(cumulative_bytes // slice_bytes)),
        len(sizes),
    ]
    return map(slice, boundaries, boundaries[1:])


def with_text_columns(
    df: DataFrame,
    text_column: Column | str,
    schema: str,
    compute: Callable[..., ColumnBatch],
    *extra_columns: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df``, replacing any with the same names.

    ``compute`` receives a slice of texts as UTF-8 bytes, with nulls as empty bytes, and the same
    slice of each of ``extra_columns`` as an Arrow array. It returns one array per output column.
    No other columns leave the JVM, and there is no shuffle.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_arrays = batch.flatten()
            texts = texts.cast(pa.large_binary()).fill_null(b"")
            for row_slice in iter_text_slices(
                pc.binary_length(texts).to_numpy(), slice_bytes
            ):
                columns = compute(
                    texts[row_slice].to_pylist(),
                    *(array[row_slice] for array in extra_arrays),
                )
                arrays = [
                    _to_arrow_array(columns[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    inputs = (
        quoted(column) if isinstance(column, str) else column
        for column in (text_column, *extra_columns)
    )
    input_struct = F.struct(
        *(column.alias(f"input_{n}") for n, column in enumerate(inputs))
    )
    # Wrap the UDF in a generator to block filter pushdown, which would evaluate it a second time.
    results = F.inline(
        F.array(F.arrow_udf(process_batches, output_schema)(input_struct))
    )
    return df.select(*map(quoted, df.drop(*output_schema.names).columns), results)


def map_batches(
    df: DataFrame,
    schema: str,
    compute: Callable[[Iterator[dict]], Iterator[ColumnBatch]],
) -> DataFrame:
    """Stream each partition through ``compute`` as batches of NumPy arrays keyed by column name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_numpy_columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        return {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(
            to_numpy_columns(batch) for batch in batches if len(batch)
        ):
            arrays = [
                _to_arrow_array(columns[field.name], field.type)
                for field in arrow_schema
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values if isinstance(values, pa.Array) else pa.array(values, data_type)
    ).cast(data_type)


def to_list_array(values: Any, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: Any) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


def doc_key_columns(id_column: str, text_column: str) -> list[Column]:
    """Return ``doc`` and ``variant``, the composite key that identifies and orders documents.

    Documents sort by integer id, nulls last. Rows with the same id are distinguished by a hash of
    the text, and rows with the same id and hash count as one document.
    """
    return [
        F.coalesce(quoted(id_column).cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.xxhash64(quoted(text_column)).alias("variant"),
    ]


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column,
    how: str = "left",
    stored_keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup_df`` to ``df``, whose join keys may be arbitrarily skewed.

    ``lookup_df`` is broadcast if its measured size is small enough. Otherwise ``df`` is salted by
    a hash of ``salt_by``, and each lookup row is replicated only to the salts that occur for its
    key. If given, ``stored_keys`` supplies those salts so that an expensive ``df`` is not computed
    twice. It must contain the join keys and ``salt_by`` for every row that has a match.
    """
    lookup_df = materialize(lookup_df)
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    salt = F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df.sparkSession)))
    key_salts_df = (df if stored_keys is None else stored_keys).select(
        *join_keys, salt.alias("_salt")
    )
    replicated_df = materialize(
        key_salts_df.distinct().join(lookup_df, list(join_keys))
    )
    salted_df = df.withColumn("_salt", salt)
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, id_column: str, text_column: str
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` documents, sampled by id hash.

    ``labels`` must have the id column and ``label``. Null ids and labels other than 0 and 1 are
    ignored. Duplicate ids are collapsed to one row with the minimum label and minimum text.
    """
    valid_labels_df = labels.where(F.col("label").cast("int").isin(0, 1))
    valid_labels_df = valid_labels_df.groupBy(quoted(id_column).alias("id")).agg(
        F.min("label").alias("label")
    )
    texts_df = docs.select(
        quoted(id_column).alias("id"), quoted(text_column).alias("text")
    )
    candidates_df = materialize(
        valid_labels_df.join(texts_df.select("id").distinct(), "id", "left_semi")
    )
    # Pre-filter to hashes below about twice the expected cutoff so that fewer rows need sorting.
    id_hash = F.pmod(F.xxhash64("id"), F.lit(2**62))
    fraction = min(1.0, (2 * max_rows + 100) / max(row_count(candidates_df), 1))
    sampled_df = (
        candidates_df.where(id_hash <= math.floor(fraction * 2**62))
        .orderBy(id_hash, "id")
        .limit(max_rows)
    )
    return (
        texts_df.join(F.broadcast(sampled_df), "id")
        .groupBy("id", F.col("label").cast("int").alias("label"))
        .agg(F.min("text").alias("text"))
    )


def collect_training_arrays(
    sample_df: DataFrame, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ``features`` and labels of a ``sample_labelled_docs`` sample as NumPy arrays.

    Rows are sorted by id so that their order does not depend on the query plan.
    """
    table = sample_df.select("id", "features", "label").toArrow().sort_by("id")
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, num_features)
    return features.astype(np.float64), table["label"].to_numpy().astype(np.float64)
