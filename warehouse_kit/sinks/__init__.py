"""Writes: inserts, table saves, partitioned loads and exports."""
