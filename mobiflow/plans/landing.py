"""Jobs over the delivery log of the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mobiflow.sources import landing, tables


def landing_manifest(
    spark: SparkSession,
    data_dir: str,
    product: str = "patterns",
    start: str = "2019-02-01",
    end: str = "2019-04-30",
) -> DataFrame:
    """Delivered files of a product covering months in a date range (inclusive)."""
    return landing.manifest(tables.landed_files(spark, data_dir), product, start, end)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes, months and deliveries of each landed product."""
    return landing.summary(tables.landed_files(spark, data_dir))


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files landing over 45 days after their month, or delivered again."""
    return landing.late_files(tables.landed_files(spark, data_dir))
