"""Table, partition and column statistics, stored in the catalog for planning.

``ANALYZE TABLE`` stores the statistics that the cost-based optimizer and
join selection read. Results are returned as DataFrames.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.catalog.info import session_setting
from warehouse_kit.operators.aggregates import exact_column_profile
from warehouse_kit.workspace import quote_ident, quote_table


def _stats_text(spark: SparkSession, table: str) -> str | None:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table(table)}").collect():
        if (row.col_name or "").strip() == "Statistics":
            return row.data_type
    return None


def table_stats(spark: SparkSession, table: str) -> DataFrame:
    """Compute and store row count and size; return them as one row."""
    spark.sql(f"ANALYZE TABLE {quote_table(table)} COMPUTE STATISTICS")
    text = _stats_text(spark, table) or ""
    size = re.search(r"(\d+) bytes", text)
    rows = re.search(r"(\d+) rows", text)
    return spark.createDataFrame(
        [(table.split(".")[-1], int(rows.group(1)) if rows else None, int(size.group(1)) if size else None)],
        "table_name STRING, row_count BIGINT, size_in_bytes BIGINT",
    )


def column_stats(spark: SparkSession, table: str, cols: Sequence[str], max_error: float = 0.01) -> DataFrame:
    """Compute and store min, max, NULL count and approximate distinct count per column.

    The distinct count is a HyperLogLog++ estimate with relative error
    ``max_error``; the other values are exact.
    """
    col_list = ", ".join(quote_ident(c) for c in cols)
    with session_setting(spark, "spark.sql.statistics.ndv.maxError", str(max_error)):
        spark.sql(f"ANALYZE TABLE {quote_table(table)} COMPUTE STATISTICS FOR COLUMNS {col_list}")
    rows = []
    for c in cols:
        info = {
            r.info_name: r.info_value
            for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table(table)} {quote_ident(c)}").collect()
        }

        def value(key: str) -> str | None:
            v = info.get(key)
            return None if v in (None, "NULL") else v

        rows.append((
            c,
            value("min"),
            value("max"),
            int(info["num_nulls"]) if value("num_nulls") else None,
            int(info["distinct_count"]) if value("distinct_count") else None,
        ))
    return spark.createDataFrame(
        rows, "col_name STRING, min_value STRING, max_value STRING, null_count BIGINT, distinct_count BIGINT"
    )


def partition_stats(spark: SparkSession, table: str, partition_col: str) -> DataFrame:
    """Compute and store row count and size for every partition; return one row each.

    The returned counts and sizes come from one pass over the table's files
    (``_metadata``), grouped by partition.
    """
    spark.sql(f"ANALYZE TABLE {quote_table(table)} PARTITION ({quote_ident(partition_col)}) COMPUTE STATISTICS")
    df = spark.table(table).select(partition_col, "_metadata.file_path", "_metadata.file_size")
    per_file = df.groupBy(partition_col, "file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.first("file_size").alias("bytes")
    )
    return per_file.groupBy(partition_col).agg(
        F.sum("rows").cast("bigint").alias("row_count"), F.sum("bytes").cast("bigint").alias("size_in_bytes")
    )


def partition_column_stats(df: DataFrame, partition_col: str, cols: Sequence[str]) -> DataFrame:
    """Exact min, max, NULL count and distinct count of each column, per partition.

    One grouped pass per column; NULL partition values form their own group.
    """
    parts = []
    for c in cols:
        prof = exact_column_profile(df, [partition_col], c)
        parts.append(prof.select(partition_col, F.lit(c).alias("col_name"), "min_value", "max_value", "null_count", "distinct_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
