"""Reading a table's definition from the catalog."""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from warehouse_kit.workspace import quote_table


@dataclass
class TableInfo:
    name: str
    provider: str
    location: str | None
    table_type: str
    partition_by: list[str] = field(default_factory=list)
    bucket_by: list[str] = field(default_factory=list)
    sort_by: list[str] = field(default_factory=list)
    num_buckets: int | None = None
    comment: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    @property
    def is_external(self) -> bool:
        return self.table_type.upper() == "EXTERNAL"


def _list_value(text: str) -> list[str]:
    text = text.strip().strip("[]")
    return [p.strip().strip("`") for p in text.split(",") if p.strip()]


def table_info(spark: SparkSession, table: str) -> TableInfo:
    """Format, location, type, partitioning, bucketing and comment of a table."""
    details: dict[str, str] = {}
    in_details = False
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table(table)}").collect():
        name = (row.col_name or "").strip()
        if name.startswith("# Detailed Table Information"):
            in_details = True
            continue
        if in_details and name:
            details[name] = row.data_type or ""
    cols = spark.catalog.listColumns(table)
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {quote_table(table)}").collect()}
    num_buckets = details.get("Num Buckets")
    return TableInfo(
        name=table,
        provider=details.get("Provider", "parquet").lower(),
        location=details.get("Location"),
        table_type=details.get("Type", "MANAGED"),
        partition_by=[c.name for c in cols if c.isPartition],
        bucket_by=_list_value(details.get("Bucket Columns", "")),
        sort_by=_list_value(details.get("Sort Columns", "")),
        num_buckets=int(num_buckets) if num_buckets and num_buckets.strip().lstrip("-").isdigit() and int(num_buckets) > 0 else None,
        comment=details.get("Comment"),
        properties=props,
    )


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a session setting for an eager step and restore it afterwards."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)
