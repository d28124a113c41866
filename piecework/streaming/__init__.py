"""Structured Streaming jobs that update a ``Store`` with exactly-once semantics across restarts.

Each job takes streaming DataFrames from any source and returns a ``DataStreamWriter``; the caller
sets the trigger and starts the query.
"""
