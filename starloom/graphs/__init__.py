"""Iterative graph algorithms implemented with joins and aggregations.

Each pass is materialized to shared scratch storage, which truncates lineage and limits
recomputation after an executor failure to one pass. Neighbours are combined by aggregation, so
the edges of a high-degree node never all go to a single task.
"""
