"""Catalog work: databases, table declarations, changes, rewrites and statistics."""
