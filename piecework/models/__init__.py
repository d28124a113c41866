"""Simple statistical models fitted using aggregations.

Each model has one term per vehicle, so its size grows with the fleet. Models are therefore saved
as tables in a ``Store`` and applied with joins, rather than held as a coefficient vector that
would have to fit on a single machine.
"""
