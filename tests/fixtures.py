"""Builders of small landed tables for hand-derived test cases.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PATTERN_SCHEMA = StructType(
    [
        StructField("placekey", StringType()),
        StructField("location_name", StringType()),
        StructField("naics_code", StringType()),
        StructField("poi_cbg", StringType()),
        StructField("visitor_home_cbgs", StringType()),
        StructField("visitor_daytime_cbgs", StringType()),
        StructField("raw_visit_counts", LongType()),
        StructField("raw_visitor_counts", LongType()),
        StructField("date_range_start", TimestampType()),
        StructField("date_range_end", TimestampType()),
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
    ]
)

PLACE_SCHEMA = StructType(
    [
        StructField("placekey", StringType()),
        StructField("location_name", StringType()),
        StructField("naics_code", StringType()),
        StructField("longitude", DoubleType()),
        StructField("latitude", DoubleType()),
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
    ]
)

SHAPE_SCHEMA = StructType(
    [
        StructField("geoid", StringType()),
        StructField("geometry", ArrayType(ArrayType(ArrayType(ArrayType(DoubleType()))))),
        StructField("aland", LongType()),
    ]
)

CROSSWALK_SCHEMA = StructType(
    [
        StructField("cbsacode", StringType()),
        StructField("metrodivisioncode", StringType()),
        StructField("csacode", StringType()),
        StructField("cbsatitle", StringType()),
        StructField("metropolitanmicropolitanstatis", StringType()),
        StructField("countycountyequivalent", StringType()),
        StructField("statename", StringType()),
        StructField("fipsstatecode", IntegerType()),
        StructField("fipscountycode", IntegerType()),
        StructField("centraloutlyingcounty", StringType()),
        StructField("sheet_row", IntegerType()),
    ]
)

POPULATION_SCHEMA = StructType(
    [
        StructField("msa", StringType()),
        StructField("geo_name", StringType()),
        StructField("pop", LongType()),
        StructField("vintage", ShortType()),
    ]
)

METRO_SHAPE_SCHEMA = StructType(
    [
        StructField("geoid", StringType()),
        StructField("name", StringType()),
        StructField("lsad", StringType()),
        StructField("aland", LongType()),
    ]
)

LANDED_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("product", StringType()),
        StructField("data_month", DateType()),
        StructField("shard", IntegerType()),
        StructField("n_bytes", LongType()),
        StructField("landed_at", TimestampType()),
    ]
)


def pattern_row(source_file, line_no, naics, poi_cbg, home, daytime=None, placekey=None):
    month = source_file.split("_")[2][:10]
    start = dt.datetime.fromisoformat(month).replace(tzinfo=dt.timezone.utc)
    return (
        placekey or f"p{line_no}",
        "Made-up place",
        naics,
        poi_cbg,
        home,
        daytime,
        10,
        5,
        start,
        start + dt.timedelta(days=31),
        source_file,
        line_no,
    )


def write_table(spark: SparkSession, folder: str, name: str, rows, schema) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]
