"""Running production totals per year over the export read as a stream.

Rows are deduplicated on their digest in the state store, so an exact repeat
arriving in a later batch adds nothing, and then summed per year in a
streaming aggregation whose state also lives in the checkpoint.  Late rows for
old years simply update their year's totals: there is no watermark, because
no row may be dropped for arriving late.  Each micro-batch writes the full
(small: one row per year) result to a folder of its own.  Readers take the latest finished one, so they
always find a whole table, and a replayed batch rewrites the same figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agripanel.functions.scalar import row_digest
from agripanel.session import finished_copies
from agripanel.sources.observations import OBSERVATION_SCHEMA
from agripanel.streaming.ingest import ROW_DIGEST, keep_state_on_disk, observation_stream


def yearly_production_stream(stream: DataFrame) -> DataFrame:
    rows = stream.where((F.col("element") == "Production") & F.col("value").isNotNull())
    distinct = rows.withColumn(ROW_DIGEST, row_digest(OBSERVATION_SCHEMA)).dropDuplicates([ROW_DIGEST])
    return distinct.groupBy("year").agg(F.sum("value").alias("production"), F.count(F.lit(1)).alias("n_rows"))


def run_yearly_production(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Update the per-year totals with every export file present now, then stop."""
    keep_state_on_disk(spark)
    totals = yearly_production_stream(observation_stream(spark, source_dir, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        totals = batch.select(F.col("year").cast("int"), "production", F.col("n_rows").cast("bigint"))
        totals.write.mode("overwrite").parquet(f"{table_dir}/batch-{batch_id:010d}")

    q = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"running totals stream failed: {q.exception()}")


def read_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The totals of the latest finished batch."""
    return spark.read.parquet(finished_copies(spark, table_dir)[-1])
