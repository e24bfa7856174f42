"""Streaming activity profile over call export files arriving in a folder.

Each arriving export file is parsed with an explicit schema. A delivery
``(source_file, line_no)`` counts once, however often it arrives: copies within a
micro-batch are merged, and the keys of earlier batches are stored beside the table
and left out. A micro-batch takes files up to a number of bytes, so that many small
exports cost no more than few large ones. Malformed lines go to a quarantine table. Every micro-batch writes its
profile counts to the partition ``batch_id=<id>`` (overwritten when a batch is
replayed after a restart), and the profile is the sum over batches. Late
records simply count in the week slot of their own call time; nothing is
dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arbora.operators import profiling as prof
from arbora.sources import calls


def start_profile_stream(
    spark: SparkSession,
    source_dir: str,
    cells: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    weeks: Sequence[int] = prof.DEFAULT_WEEKS,
    max_bytes_per_trigger: int = 256 << 20,
    available_now: bool = True,
) -> StreamingQuery:
    lines = (
        spark.readStream.schema(calls.CALL_LINE_SCHEMA)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(source_dir)
    )
    lookup = cells.persist()
    keys_dir = f"{table_dir.rstrip('/')}_keys"
    spark.createDataFrame([], "source_file string, line_no long").write.mode("overwrite").parquet(f"{keys_dir}/batch_id=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        stored = spark.read.schema("source_file string, line_no long, batch_id long").parquet(keys_dir)
        # Exports arrive in order of their names: by the range of names, stored files of other batches are skipped unread.
        first, last = batch.agg(F.min("source_file"), F.max("source_file")).first()
        earlier = stored.where((F.col("batch_id") < batch_id) & F.col("source_file").between(F.lit(first), F.lit(last)))
        records = calls.call_records(batch).join(earlier.select(*calls.KEY), calls.KEY, "left_anti").persist()
        regional = prof.lookup_region(records, lookup)
        prof.activity_profile(regional, weeks).write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
        calls.call_line_errors(batch).write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        records.select(*calls.KEY).write.mode("overwrite").parquet(f"{keys_dir}/batch_id={batch_id}")
        records.unpersist()
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current profile: batch counts summed per key."""
    return spark.read.parquet(table_dir).groupBy(*prof.PROFILE_KEY).agg(F.sum("n").cast("long").alias("n"))
