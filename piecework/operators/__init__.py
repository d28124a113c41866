"""DataFrame transformations that do not modify stored tables.

Most take a ``Layout`` or column names and work on any keyed table. Those that number rows or
iterate trigger Spark jobs eagerly and materialize intermediate results in the shared scratch
directory.
"""
