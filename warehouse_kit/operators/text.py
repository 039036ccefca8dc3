"""Line search and line ranges over tables of lines or whole texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def search_lines(df: DataFrame, keep: Sequence[str], line_col: str, word: str) -> DataFrame:
    """Lines containing ``word`` literally, ignoring case."""
    hit = F.instr(F.lower(F.col(line_col)), F.lit(word.lower())) > 0
    return df.where(hit).select(*keep, line_col)


def slice_lines(df: DataFrame, keep: Sequence[str], line_no_col: str, line_col: str, first: int, last: int) -> DataFrame:
    """Lines numbered ``first`` to ``last`` inclusive."""
    return df.where(F.col(line_no_col).between(first, last)).select(*keep, line_no_col, line_col)


def text_lines(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line of every text, numbered from 1."""
    exploded = df.select(id_col, F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("_pos", "line"))
    return exploded.select(id_col, (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line")
