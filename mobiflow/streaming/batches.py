"""Exactly-once micro-batch bookkeeping shared by the streaming jobs.

Every job writes what a micro-batch contributed into its own folder
``<state>/batch=<id>``, overwriting that folder when a batch is replayed
after a failure, so the folder set always equals the committed batches.
Results are associative re-aggregations over those folders; they do not
depend on how the stream was cut into batches or on restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


def batch_folder(state_path: str, batch_id: int) -> str:
    return f"{state_path.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, state_path: str, batch_id: int, by: tuple[str, ...] = ()) -> DataFrame:
    """Write one batch's contribution and return it as read back.

    A replay of the batch overwrites it.  Columns in ``by`` become folders, so
    later reads can skip what they do not need.
    """
    folder = batch_folder(state_path, batch_id)
    df.write.mode("overwrite").partitionBy(*by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def numbered_batches(spark: SparkSession, state_path: str, schema: StructType, before: int | None) -> DataFrame:
    """Committed contributions with the number of their ``batch``."""
    with_batch = StructType(schema.fields + [StructField("batch", LongType())])
    try:
        df = spark.read.schema(with_batch).parquet(state_path)
    except AnalysisException:
        return spark.createDataFrame([], with_batch)
    return df if before is None else df.where(F.col("batch") < before)


def read_batches(
    spark: SparkSession, state_path: str, schema: StructType, before: int | None = None
) -> DataFrame:
    """Committed contributions, optionally only of batches before ``before``.

    Before the first batch the result is empty with ``schema``.
    """
    return numbered_batches(spark, state_path, schema, before).drop("batch")


def last_batch(spark: SparkSession, state_path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """Rows of the newest batch that has any, optionally the newest before ``before``."""
    batches = numbered_batches(spark, state_path, schema, before)
    newest = batches.agg(F.max("batch")).first()[0]
    return batches.where(F.col("batch") == F.lit(newest)).drop("batch")


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of one landed table as they arrive in ``data_dir``.

    Files or folders named ``<name>.parquet`` or ``<name>-<anything>.parquet``
    belong to the table; each new file is picked up once.
    """
    paths = f"{data_dir.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(paths).schema).option("basePath", data_dir)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(paths)


def run_available(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, then stop; progress survives restarts."""
    query: StreamingQuery = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def newest_by(spark: SparkSession, state_path: str, schema: StructType, key: str, before: int | None = None) -> DataFrame:
    """For each value of ``key``, the rows of the newest batch that has it."""
    batches = numbered_batches(spark, state_path, schema, before)
    newest = batches.groupBy(key).agg(F.max("batch").alias("batch"))
    return batches.join(newest, [key, "batch"], "left_semi").drop("batch")
