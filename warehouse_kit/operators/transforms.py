"""Row-wise reshaping: projection, filters, derived and retyped columns,
unpivot and string rendering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def project(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Select columns, ``*`` and aliased expressions."""
    return df.select(*cols)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows matching a Column or SQL predicate."""
    return df.where(predicate)


def derive_columns(
    df: DataFrame,
    add: Mapping[str, Column] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add, drop and rename columns in one step."""
    out = df
    if add:
        out = out.withColumns(dict(add))
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def cast_columns(df: DataFrame, types: Mapping[str, DataType | str], strict: bool = True) -> DataFrame:
    """Retype columns in place. Strict casts fail on bad values; lenient ones give NULL."""
    cols = []
    for f in df.schema.fields:
        if f.name in types:
            c = F.col(f.name).cast(types[f.name]) if strict else F.col(f.name).try_cast(types[f.name])
            cols.append(c.alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def unpivot(
    df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str = "measure", value: str = "amount"
) -> DataFrame:
    """Turn columns into (name, value) rows; NULL values stay as rows."""
    return df.unpivot(list(ids), list(values), name, value)


def format_rows(df: DataFrame, template: str, *cols: str, name: str = "value") -> DataFrame:
    """Render each row as one string column from a ``printf``-style template."""
    return df.select(F.format_string(template, *[F.col(c) for c in cols]).alias(name))
