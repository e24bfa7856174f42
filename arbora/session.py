"""Session helpers: table paths, shared work folders and checkpoints."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("arbora")


def table_path(tables_dir: str, name: str) -> str:
    """Path of the parquet table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and checkpoints below it, because it is
    reachable from every executor. When the setting is absent (a laptop or a
    unit test) a fresh local folder is made and registered for this session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="arbora-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder below the checkpoint root for job outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/arbora/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the shared checkpoint folder and cut its lineage.

    Unlike a local checkpoint, the data survives the loss of the executors that
    computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpoint_and_cache(df: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, keep the result cached for the reads
    that follow, and release the cache of the ``previous`` generation.

    Iterative jobs read each generation several times (one job per step); the
    cache serves those reads, and the checkpoint bounds what an executor loss
    can cost.
    """
    fresh = reliable_checkpoint(df).persist(StorageLevel.MEMORY_AND_DISK)
    if previous is not None:
        previous.unpersist()
    return fresh
