"""Intermediate tables that outlive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from warehouse_kit.workspace import checkpoint_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path below the cluster's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the cluster's checkpoint folder and read it back.

    Cuts the lineage, runs the plan once however often the result is read, and
    lets later readers fetch only the columns they need.
    """
    path = shared_folder(df.sparkSession, "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
