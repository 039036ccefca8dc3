"""Bounded size checks used before broadcasting or collecting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side may be copied to every task when it has at most this many rows and
# its rows, written out as JSON text, take at most this many bytes.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def quote_name(name: str) -> str:
    """A column name quoted so dots and other signs are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def fits(df: DataFrame, max_rows: int, max_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and (unless ``max_bytes``
    is None) at most ``max_bytes`` bytes of row text.

    Rows and bytes are summed up by every task for its own part, so no rows
    move. The text length of a row is an upper-side measure of what the row
    takes once copied (names and digits written out).
    """
    size = F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*[F.col(quote_name(c)) for c in df.columns])))), F.lit(0))
    row = df.agg(F.count(F.lit(1)).alias("n"), (F.lit(0) if max_bytes is None else size).alias("b")).first()
    return row.n <= max_rows and (max_bytes is None or row.b <= max_bytes)


def fair_share(total_rows: int, tasks: int) -> int:
    """Rows one task should handle when ``total_rows`` spread over ``tasks``."""
    return max(1, -(-total_rows // max(1, tasks)))
