"""Writers for the job outputs.

Month tables are written partitioned by ``month`` with dynamic partition
overwrite, so a run replaces exactly the months it produced and a rerun
leaves the same table.  Per-file outputs are partitioned by the output name
of their source file.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_by_month(df: DataFrame, path: str, fmt: str = "parquet", months: Iterable[str] = ()) -> None:
    """Write a month-partitioned table, replacing only the months present.

    ``months`` (``YYYY-MM``) names the months that were run: those without rows
    end up empty instead of keeping the rows of an earlier run.
    """
    months = tuple(months)
    rows = Observation()
    if months:
        df = df.observe(rows, *[F.count_if(F.col("month") == F.lit(f"{m}-01").cast("date")).alias(m) for m in months])
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .format(fmt)
        .save(path)
    )
    for month in [m for m in months if not rows.get[m]]:
        df.drop("month").limit(0).write.mode("overwrite").format(fmt).save(f"{path}/month={month}-01")


def read_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Read a month-partitioned Parquet table."""
    return spark.read.option("basePath", path).parquet(path)


def write_per_file(df: DataFrame, path: str, name_col: str = "out_name", fmt: str = "csv") -> None:
    """One output folder per source file, named by ``name_col``.

    Rows are clustered by the name first, so most files' rows end up in one part
    file; adaptive execution spreads those of a very large file over several.
    """
    writer = df.hint("rebalance", name_col).write.mode("overwrite").partitionBy(name_col).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true").option("quoteAll", "true").option("escape", '"')
    writer.save(path)


def write_single_csv(df: DataFrame, path: str, order: list[str] | None = None) -> None:
    """One headed CSV file for a table whose size is bounded (one row per key).

    The final merge to one file runs in one task by definition; callers use
    it for outputs bounded by geography, such as one row per block group.
    """
    out = df.repartition(1)
    if order:
        out = out.sortWithinPartitions(*order)
    out.write.mode("overwrite").option("header", "true").option("quoteAll", "true").csv(path)


def write_month_csv(df: DataFrame, path: str, order_col: str, parts: int | None = None) -> None:
    """Headed CSV files per month, rows ordered by ``order_col`` as text.

    By default each month is one file, written by one task (the sort spills
    to disk, so a large month streams instead of being held in memory).  For
    months too large for one writer, ``parts`` range-partitions the rows by
    month and ``order_col`` into that many ordered part files written in
    parallel (a large month spans several); reading a month's parts in name
    order gives its rows in order.
    Codes are quoted so they read back unchanged.
    """
    if parts:
        laid_out = df.repartitionByRange(parts, "month", order_col)
    else:
        laid_out = df.repartition("month")
    (
        laid_out.sortWithinPartitions("month", order_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .option("header", "true")
        .option("quoteAll", "true")
        .option("escape", '"')
        .csv(path)
    )


def read_month_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read month CSV exports back; ``month`` comes from each file's folder."""
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("enforceSchema", "false")
        .csv(path)
    )
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"month=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return df.withColumn("month", F.to_date(folder))
