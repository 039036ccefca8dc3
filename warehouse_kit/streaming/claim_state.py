"""Current-state claim table kept up to date from streamed audit versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from warehouse_kit.catalog.ddl import publish_folder_view
from warehouse_kit.operators.versions import merge_latest_into


def run_claim_state(
    spark: SparkSession,
    source_folder: str,
    schema: StructType,
    target_path: str,
    staging_path: str,
    checkpoint: str,
    record: list[str],
    order_col: str = "load_dtm",
    buckets: int = 64,
    files_per_batch: int | None = None,
    table: str | None = None,
) -> None:
    """Merge every micro-batch of audit versions into the current-state folder.

    Each merge keeps, per record, the versions with the latest load time seen
    so far (ties kept, repeats collapsed); an older version arriving late
    never replaces a newer one. Merges are idempotent, so a batch replayed
    after a restart changes nothing. All batches stage in ``staging_path``, which
    holds the last one's buckets only.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    versions = reader.parquet(source_folder)

    columns = [f.name for f in schema.fields]

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        merge_latest_into(session, batch, target_path, staging_path, record, order_col, buckets)
        if table:
            publish_folder_view(session, table, target_path, columns)

    query = (
        versions.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
