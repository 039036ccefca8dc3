"""Running booked totals per canonical architecture over streamed booking lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from warehouse_kit.functions.text import canonical_name


def arch_totals_stream(lines: DataFrame, architectures: DataFrame) -> DataFrame:
    """Streaming totals per architecture, each booking_id counted once.

    Booking ids seen so far are kept in the de-duplication state with no
    watermark, so a copy arriving any time later is still dropped and late
    lines are counted whatever their lag. The architecture table is small and
    static; it is joined as a broadcast.
    """
    distinct_lines = lines.select("booking_id", "ato_arch_name", "total_bookings").dropDuplicates(["booking_id"])
    arch = architectures.select(F.col("arch_name").alias("_arch_key"), "arch_name")
    named = distinct_lines.withColumn("_arch_key", canonical_name("ato_arch_name")).join(
        F.broadcast(arch), "_arch_key", "left"
    )
    return named.groupBy("arch_name").agg(
        F.sum("total_bookings").alias("booked_total"), F.count(F.lit(1)).alias("line_count")
    )


def run_arch_totals(
    spark: SparkSession,
    source_folder: str,
    schema: StructType,
    architectures: DataFrame,
    target_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    table: str | None = None,
) -> None:
    """Process every landed booking file and keep the totals table current.

    The full (small: one row per architecture) result replaces the target
    table (at ``target_path``) after each micro-batch, so a replayed batch
    rewrites the same totals.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    totals = arch_totals_stream(reader.parquet(source_folder), architectures)

    def publish(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite").format("parquet").option("path", target_path)
        if table:
            writer.saveAsTable(table)
        else:
            writer.save()

    query = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
