"""Where a job keeps the files and tables it writes.

A job that writes gets its own database and folder, both named after the job
plus a random token, so reruns and concurrent runs never collide. The folder
lives under shared storage: the ``warehouse_kit.scratch.dir`` setting when the
deployment names one, else the session's warehouse folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

SCRATCH_SETTING = "warehouse_kit.scratch.dir"


def quote_ident(name: str) -> str:
    """Quote one identifier part for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def quote_table(name: str) -> str:
    """Quote a possibly database-qualified table name."""
    return ".".join(quote_ident(part) for part in name.split("."))


def sql_string(value: str) -> str:
    """Render text as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def scratch_root(spark: SparkSession) -> str:
    root = spark.conf.get(SCRATCH_SETTING, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_warehouse_kit"
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: the one the context already uses, else the
    cluster's ``spark.checkpoint.dir`` setting; a folder under the scratch
    root is set only when neither names one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    current = spark.conf.get("spark.checkpoint.dir", None) or scratch_root(spark) + "/checkpoints"
    sc.setCheckpointDir(current)
    return current


@dataclass(frozen=True)
class Workspace:
    spark: SparkSession
    database: str
    path: str

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"


def new_workspace(spark: SparkSession, job: str) -> Workspace:
    """Create a fresh database and folder for one run of ``job``."""
    token = uuid.uuid4().hex[:10]
    name = f"{job}_{token}".lower()
    path = f"{scratch_root(spark)}/{name}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_ident(name)} LOCATION {sql_string(path + '/db')}"
    )
    return Workspace(spark, name, path)
