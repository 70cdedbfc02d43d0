"""Per-file partial count tables whose columns differ from file to file.

A CSV scan over many files binds columns by position, which would put one
file's Dining counts under another file's Education.  Instead every file is
read as text lines, each line is paired with its own file's header (found by
content, so no row order is needed), and fields are matched to names through
a map.  Everything stays distributed: the header table holds one row per
file and is joined, not collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.functions.taxonomy import CATEGORIES
from mobiflow.operators.supply import sum_partial_counts


def _fields(line):
    return F.transform(F.split(line, ","), lambda s: F.regexp_replace(F.trim(s), r'\A"|"\z', ""))


def read_partial_counts(spark: SparkSession, path: str, key: str = "GEOID") -> DataFrame:
    """Long-to-wide read of partial count CSVs: key plus the five categories.

    Absent columns are null; values stay text until summed.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select(F.col("value"), F.col("_metadata.file_path").alias("file"))
        .where(F.length(F.trim("value")) > 0)
    )
    is_header = F.element_at(_fields(F.col("value")), 1) == key
    headers = lines.where(is_header).select("file", _fields(F.col("value")).alias("names"))
    rows = lines.where(~is_header).join(headers, "file")
    named = rows.select(F.map_from_arrays("names", _fields(F.col("value"))).alias("m"))
    return named.select(
        F.col("m")[key].alias(key), *[F.try_element_at("m", F.lit(c)).alias(c) for c in CATEGORIES]
    )


def totals_from_partials(spark: SparkSession, path: str) -> DataFrame:
    """Sum partial count files into one row per block group."""
    return sum_partial_counts(read_partial_counts(spark, path)).select("GEOID", *CATEGORIES)


def read_partial_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Partial count tables written as Parquet with differing category columns.

    Schemas are merged by column name (``mergeSchema``); a category a file
    lacks reads as null.  Each category column must have one type across
    files; counts written as doubles in some files and integers in others
    belong in the CSV route.
    """
    return spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true").parquet(path)


def totals_from_partial_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Sum Parquet partial count tables into one row per block group."""
    return sum_partial_counts(read_partial_parquet(spark, path)).select("GEOID", *CATEGORIES)
