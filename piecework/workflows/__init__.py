"""Workflows that modify the tables of a ``Store``.

Each commits its changes in transactions, so it can be interrupted at any point and safely rerun.
"""
