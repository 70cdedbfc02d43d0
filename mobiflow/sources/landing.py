"""The landing folder: delivered files, their months and re-deliveries.

``landed_files`` records one row per delivery (a file can land again later,
sometimes with another size).  The helpers here describe deliveries per file
and per product; ``list_files`` reads the same facts from a real folder with
the binary-file source, without reading file contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.sources.patterns import file_month, file_shard

# Product of a delivered file, by the first part of its name.
PRODUCT_OF_PREFIX = {"Foot": "patterns", "Spend": "spend", "Places": "places"}


def per_file(deliveries: DataFrame) -> DataFrame:
    """One row per file name: month, shard, delivery count and latest size.

    The size is that of the latest delivery, ties broken by the larger size.
    """
    return deliveries.groupBy("file_name").agg(
        F.first("product").alias("product"),
        F.min("data_month").alias("data_month"),
        F.min("shard").alias("shard"),
        F.count("*").alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.max_by("n_bytes", F.struct("landed_at", "n_bytes")).alias("n_bytes"),
    )


def manifest(deliveries: DataFrame, product: str, start: str, end: str) -> DataFrame:
    """Files of a product whose covered month lies in ``[start, end]``."""
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    chosen = deliveries.where((F.col("product") == product) & F.col("data_month").between(lo, hi))
    return per_file(chosen).select(
        "file_name", "data_month", "shard", "deliveries", "first_landed_at", "last_landed_at", "n_bytes"
    )


def summary(deliveries: DataFrame) -> DataFrame:
    """Per product: files, bytes of their latest deliveries, months, deliveries."""
    files = per_file(deliveries)
    return files.groupBy("product").agg(
        F.count("*").alias("n_files"),
        F.sum("n_bytes").alias("total_bytes"),
        F.min("data_month").alias("first_month"),
        F.max("data_month").alias("last_month"),
        F.sum("deliveries").alias("n_deliveries"),
    )


def days_after_month(data_month: Column, ts: Column) -> Column:
    """Whole days from the start of the month after ``data_month`` (UTC) to ``ts``."""
    start = F.unix_date(F.add_months(data_month, 1)).cast("long") * 86400
    return F.floor((F.unix_seconds(ts) - start) / F.lit(86400)).cast("int")


def late_files(deliveries: DataFrame, max_days: int = 45) -> DataFrame:
    """Files first landing more than ``max_days`` after their month, or landing twice."""
    files = per_file(deliveries).withColumn(
        "days_late", days_after_month(F.col("data_month"), F.col("first_landed_at"))
    )
    return files.where((F.col("days_late") > max_days) | (F.col("deliveries") > 1)).select(
        "file_name", "product", "data_month", "first_landed_at", "days_late", "deliveries"
    )


def list_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Deliveries found in a folder: name, product, month, shard, size, time.

    Only file metadata is read (the content column is pruned from the scan).
    """
    found = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length", "modificationTime")
    )
    name = F.regexp_extract("path", r"([^/]+)\z", 1)
    prefix = F.regexp_extract(name, r"\A([^_]*)_", 1)
    product = F.try_element_at(
        F.create_map(*[F.lit(x) for kv in PRODUCT_OF_PREFIX.items() for x in kv]), prefix
    )
    return found.select(
        name.alias("file_name"),
        product.alias("product"),
        file_month(name).alias("data_month"),
        file_shard(name).alias("shard"),
        F.col("length").alias("n_bytes"),
        F.col("modificationTime").alias("landed_at"),
    )
