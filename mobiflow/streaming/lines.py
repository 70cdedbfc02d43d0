"""Which lines of which files a stream has taken, as ranges of line numbers.

Files arrive whole or in large pieces, so a file's lines make up few ranges,
mostly one.  The state therefore grows with the files, not with their lines.
Each batch stores the ranges of the files it touched; a repeated batch writes
over its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiflow.streaming.batches import numbered_batches, write_batch

RANGES = "source_file string, first long, last long"


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Join the ranges of each file that overlap or follow each other without a gap."""
    ordered = Window.partitionBy("source_file").orderBy("first", "last")
    before = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(before.isNull() | (F.col("first") > before + 1), 1).otherwise(0)
    numbered = ranges.withColumn("starts", starts).withColumn("number", F.sum("starts").over(ordered))
    return numbered.groupBy("source_file", "number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


def taken_ranges(spark: SparkSession, state: str, before: int | None = None) -> DataFrame:
    """``source_file, first, last``: all lines taken, optionally before a batch."""
    stored = numbered_batches(spark, state, spark.createDataFrame([], RANGES).schema, before)
    newest = stored.groupBy("source_file").agg(F.max("batch").alias("batch"))
    return stored.join(newest, ["source_file", "batch"]).drop("batch")


def take_new_lines(rows: DataFrame, batch: DataFrame, state: str, batch_id: int) -> DataFrame:
    """Those ``rows`` of a ``batch`` whose line no earlier batch has taken, one per line.

    All lines of the batch are remembered, also those that are not among the
    rows, so that the ranges have no gaps.
    """
    spark = rows.sparkSession
    known = taken_ranges(spark, state, before=batch_id)
    lines = batch.select("source_file", "line_no").distinct()
    touched = known.join(lines.select("source_file").distinct(), "source_file", "left_semi")
    single = lines.select("source_file", F.col("line_no").alias("first"), F.col("line_no").alias("last"))
    write_batch(merged_ranges(touched.unionByName(single)), state, batch_id)
    held = known.withColumnRenamed("source_file", "held_file")
    seen = (F.col("source_file") == F.col("held_file")) & F.col("line_no").between(F.col("first"), F.col("last"))
    return rows.dropDuplicates(["source_file", "line_no"]).join(held, seen, "left_anti")
