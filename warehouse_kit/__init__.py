"""Batch warehouse jobs on Spark DataFrames.

The package loads raw feeds into partitioned and bucketed tables, changes and
compacts those tables, normalises dates and text, runs joins (broadcast,
bucketed, skew-resistant), aggregations and rankings, and exports results.
Every operator is a plain function over ``DataFrame``, ``Column`` or a table
name, so Catalyst plans the whole job.
"""

__all__ = ["catalog", "functions", "operators", "plans", "sinks", "sources", "streaming"]
