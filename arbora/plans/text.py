"""Text-file jobs: read a folder of text files and write word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arbora.operators import dataflow as flow


def run_word_count(spark: SparkSession, text_glob: str, out_path: str) -> DataFrame:
    """Count tokens of a folder or glob of text files and write ``word, n`` as parquet."""
    lines = spark.read.option("lineSep", "\n").text(text_glob).withColumnRenamed("value", "line")
    counts = flow.word_count(lines)
    counts.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
