"""Predefined jobs that run on a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
``output_dir``, the root of a ``Store``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs never modify their input directory.

If a job's result can be expressed in SQL, ``sql/<job>.sql`` contains the equivalent DuckDB query.
"""

from importlib.resources import files


def result_sql(job: str) -> str | None:
    """Return the SQL that computes a job's result from the input tables, or None if it has none."""
    sql_file = files(__name__) / "sql" / f"{job}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
