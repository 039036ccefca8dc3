"""Loads from folders that keep their files: each file enters the table once.

A table partitioned by load run holds the rows, and a ledger names the files of every
run with their size and time. A run first writes down which files it takes and then
stores their rows in its own partition, in one step. A run that stopped in between is
finished first by the next one, from the same files, so nothing is lost or doubled.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.catalog.ddl import create_partitioned_table
from warehouse_kit.catalog.switch import replace_partitions

LEDGER = "path STRING, size BIGINT, modified TIMESTAMP, load_run INT"
RUN = "load_run"


def create_ledger(spark: SparkSession, ledger: str) -> None:
    """Declare an empty table of loaded files."""
    create_partitioned_table(spark, ledger, LEDGER, [RUN])


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """Path, size and time of every file below a folder; contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"))


def load_new_files(spark: SparkSession, folder: str, table: str, ledger: str, read: Callable[[list[str]], DataFrame]) -> int:
    """Add the files of ``folder`` that were not loaded before; returns the number of files added.

    ``read`` turns the paths of some files into the rows of ``table`` but for ``load_run``, which both
    tables are partitioned by. A file is known by path, size and time: one that was written
    anew is loaded again. The source files stay. One load of a table runs at a time.
    """
    last = spark.table(ledger).agg(F.max(RUN)).first()[0] or 0
    if last and spark.table(table).where(F.col(RUN) == last).isEmpty():
        _store(spark, table, ledger, read, last)
    new = folder_files(spark, folder).join(spark.table(ledger), ["path", "size", "modified"], "left_anti")
    added = replace_partitions(new.withColumn(RUN, F.lit(last + 1)), ledger)
    if added:
        _store(spark, table, ledger, read, last + 1)
    return added


def _store(spark: SparkSession, table: str, ledger: str, read: Callable[[list[str]], DataFrame], run: int) -> None:
    """Put the rows of a run's files in the run's partition."""
    # Readers take paths as patterns.
    paths = [re.sub(r"([\\{}\[\]*?])", r"\\\1", r.path) for r in spark.table(ledger).where(F.col(RUN) == run).select("path").collect()]
    replace_partitions(read(paths).withColumn(RUN, F.lit(run)), table)
