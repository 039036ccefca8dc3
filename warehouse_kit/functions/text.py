"""Text normalisation built from native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Upper-case and strip leading and trailing spaces (U+0020 only; tabs stay)."""
    return F.upper(F.trim(_col(c)))


def canonical_name(c: Column | str) -> Column:
    """The canonical spelling of a keyed-in name, as stored in lookup tables."""
    return normalize_text(c)


def literal_regex(sep: str) -> str:
    """A Java regular expression matching ``sep`` literally."""
    return "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_fields(c: Column | str, sep: str) -> Column:
    """Split at every occurrence of ``sep``; trailing empty fields are kept."""
    return F.split(_col(c), literal_regex(sep), -1)


def split_field(c: Column | str, sep: str, i: int) -> Column:
    """The i-th field (from 0) of delimited text; NULL when the line is shorter."""
    return F.get(split_fields(c, sep), i)
