"""Delimited text tables with a declared separator, schema and NULL text.

The table itself is a text table over the folder (one raw line per row); the
separator, the typed columns and the NULL text are table properties. Reading
splits each line at every separator without quoting, so unlike the CSV
source an empty field stays empty text and only the declared NULL text reads
as NULL. Changing the NULL text changes how the existing files are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from warehouse_kit.catalog.ddl import set_properties
from warehouse_kit.catalog.info import table_info
from warehouse_kit.sources.readers import typed_fields
from warehouse_kit.workspace import quote_table, sql_string

SEP_PROP = "delimited.separator"
SCHEMA_PROP = "delimited.schema"
NULL_PROP = "delimited.null_text"


def create_delimited_table(
    spark: SparkSession, table: str, path: str, schema: StructType | str, sep: str = "|", null_text: str | None = None
) -> None:
    """Declare an external delimited table over the text files in ``path``."""
    ddl = schema if isinstance(schema, str) else ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields
    )
    props = {SEP_PROP: sep, SCHEMA_PROP: ddl}
    if null_text is not None:
        props[NULL_PROP] = null_text
    items = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in props.items())
    spark.sql(
        f"CREATE TABLE {quote_table(table)} (value STRING) USING text "
        f"LOCATION {sql_string(path)} TBLPROPERTIES ({items})"
    )


def set_null_format(spark: SparkSession, table: str, null_text: str) -> None:
    """Choose the text that reads as NULL in a delimited table's files."""
    set_properties(spark, table, {NULL_PROP: null_text})
    spark.catalog.refreshTable(table)


def read_delimited_table(spark: SparkSession, table: str) -> DataFrame:
    """The typed rows of a delimited table, as its properties declare them."""
    props = table_info(spark, table).properties
    schema = StructType.fromDDL(props[SCHEMA_PROP])
    null_text = props.get(NULL_PROP)
    return spark.table(table).select(*typed_fields(F.col("value"), schema, props[SEP_PROP], null_text))
