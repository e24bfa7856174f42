"""Streaming word count over text files arriving in a folder.

Each micro-batch counts its own lines and writes the counts to the partition
``batch_id=<id>`` of the count table, overwriting it when Spark replays the batch
after a restart, so every line is counted exactly once. Progress (which files
belong to which batch) lives in the checkpoint folder. Reading the table sums
the batch partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arbora.operators.dataflow import word_count


def start_word_count_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 16,
    available_now: bool = True,
) -> StreamingQuery:
    lines = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(source_dir)
        .select(F.col("value").alias("line"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        word_count(batch).write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_word_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current totals: the batch counts summed per word."""
    return spark.read.parquet(table_dir).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
