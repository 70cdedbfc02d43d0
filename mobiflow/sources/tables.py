"""Scans of the landed Parquet tables.

Each reader selects only the columns its jobs use so the Parquet scan prunes
the rest (``ReadSchema`` in the plan); filters written after the read are
pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "foot_patterns",
    "poi_places",
    "block_group_shapes",
    "cbsa_crosswalk",
    "metro_population",
    "metro_shapes",
    "landed_files",
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table."""
    return spark.read.parquet(table_path(data_dir, name))


def foot_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "foot_patterns")


def poi_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "poi_places")


def block_group_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "block_group_shapes")


def cbsa_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cbsa_crosswalk")


def metro_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metro_population")


def metro_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metro_shapes")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")
