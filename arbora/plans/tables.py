"""Stored tables maintained across runs: the call-record table with its
quarantine, and an activity profile merged batch by batch.

Both jobs are safe to re-run: work already stored is recognised and skipped,
and a run stopped part-way leaves nothing that a later run would count twice.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from arbora.operators import profiling as prof
from arbora.sources import calls

log = logging.getLogger("arbora.tables")

def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def ingest_call_records(spark: SparkSession, calls_glob: str, records_dir: str, quarantine_dir: str) -> DataFrame:
    """Parse exports into a record table partitioned by ``call_date`` and a
    quarantine table, adding only keys ``(source_file, line_no)`` not stored yet.

    A key's call date never changes, so the new records are compared only with
    the stored partitions of the call dates they touch: the dates are collected
    (one row per day), the stored table is read with a partition filter, and an
    anti-join on the key leaves the rows to append. Re-running on the same files
    appends nothing.
    """
    lines = spark.read.schema(calls.CALL_LINE_SCHEMA).parquet(calls_glob)
    records = calls.call_records(lines).withColumn("call_date", F.to_date("ts")).persist(StorageLevel.MEMORY_AND_DISK)
    errors = calls.call_line_errors(lines)
    if _path_exists(spark, records_dir):
        dates = [r["call_date"] for r in records.select("call_date").distinct().collect()]
        stored = spark.read.schema(records.schema).parquet(records_dir).filter(F.col("call_date").isin(dates)).select("call_date", *calls.KEY)
        fresh = records.join(stored, ["call_date", *calls.KEY], "left_anti")
    else:
        fresh = records
    if _path_exists(spark, quarantine_dir):
        errors = errors.join(spark.read.schema(errors.schema).parquet(quarantine_dir).select(*calls.KEY), calls.KEY, "left_anti")
    fresh.write.mode("append").partitionBy("call_date").parquet(records_dir)
    errors.write.mode("append").parquet(quarantine_dir)
    records.unpersist()
    table = spark.read.schema(fresh.schema).parquet(records_dir)
    return table.select(*calls.RECORD_COLUMNS, F.col("call_date").cast(DateType()))


#: Each batch scans the exports for its files, so a run has at most so many batches, however many files there are.
MOST_BATCHES = 8
LEDGER_SCHEMA = StructType([StructField("source_file", StringType(), False), StructField("version", LongType(), False)])


def _committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Versions whose ledger entry was fully written (it is written last)."""
    out = []
    for name in _list_dirs(spark, f"{table_dir}/ledger"):
        if name.startswith("v=") and _path_exists(spark, f"{table_dir}/ledger/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def stored_profile(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The counts of all merged batches, summed by key; null before the first."""
    versions = _committed_versions(spark, table_dir)
    if not versions:
        return None
    parts = spark.read.parquet(*[f"{table_dir}/profile/v={v:09d}" for v in versions])
    return parts.groupBy(*prof.PROFILE_KEY).agg(F.sum("n").alias("n"))


def merged_files(spark: SparkSession, table_dir: str) -> DataFrame | None:
    if not _committed_versions(spark, table_dir):
        return None
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{table_dir}/ledger")
    committed = _committed_versions(spark, table_dir)
    return ledger.filter(F.col("version").isin(committed)).select("source_file")


def upsert_profile(
    spark: SparkSession,
    calls_glob: str,
    cells_path: str,
    table_dir: str,
    batch_files: int = 8,
    max_batches: int | None = None,
    weeks: Sequence[int] = prof.DEFAULT_WEEKS,
) -> DataFrame:
    """Merge the profile counts of export files into a stored profile, batch by batch.

    Export files are taken in ascending name order, ``batch_files`` per batch or an
    eighth of the new files if that is more, skipping files the ledger records as merged. Each batch reads only its own files,
    writes their counts as a new part of the profile and then its ledger entry; only
    parts with a complete ledger entry count, so a stop between the two steps leaves
    the batch to be redone. Reading the profile sums its parts by key. ``max_batches``
    stops early, as an interrupted run would.
    """
    lines = spark.read.schema(calls.CALL_LINE_SCHEMA).parquet(calls_glob)
    cells = calls.cell_regions(spark.read.schema(calls.CELL_LINE_SCHEMA).parquet(cells_path))
    names = lines.select("source_file").distinct()
    done = merged_files(spark, table_dir)
    if done is not None:
        names = names.join(done, "source_file", "left_anti")
    todo = [r["source_file"] for r in names.orderBy("source_file").collect()]
    versions = _committed_versions(spark, table_dir)
    version = versions[-1] if versions else 0
    batch_files = max(batch_files, -(-len(todo) // MOST_BATCHES))
    for i in range(0, len(todo), batch_files):
        if max_batches is not None and i // batch_files >= max_batches:
            break
        batch = todo[i : i + batch_files]
        batch_lines = lines.where(F.col("source_file").isin(batch))
        counts = prof.activity_profile(prof.lookup_region(calls.call_records(batch_lines), cells), weeks)
        version += 1
        counts.write.mode("overwrite").parquet(f"{table_dir}/profile/v={version:09d}")
        spark.createDataFrame([(f, version) for f in batch], LEDGER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{table_dir}/ledger/v={version:09d}"
        )
        log.info("merged %d export files as profile part %d", len(batch), version)
    result = stored_profile(spark, table_dir)
    if result is None:
        return spark.createDataFrame([], "user_id long, region int, week_slot int, is_weekend boolean, time_slot int, n long")
    return result.select(*prof.PROFILE_COLUMNS)
