"""Relational operators over DataFrames: joins, aggregates, rankings,
numbering, versions, hierarchies and line search."""
