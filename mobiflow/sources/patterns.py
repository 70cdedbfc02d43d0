"""Pattern deliveries: file names, typed scans and completeness checks.

Delivered files are named ``<Product>_<shard>_<YYYY-MM-01>.csv.gz``.  The
month a row belongs to is the date in its file name (late corrections carry
an earlier ``date_range_start`` but belong to the file's month), and the same
file line ingested twice is one record.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiflow.sources import tables

# Only foot-traffic files feed the flow jobs; other products share the folder.
FOOT_MARKER = "Foot"

_FILE_DATE = r"_([0-9]{4}-[0-9]{2}-01)(?:[^0-9]|\z)"
_FILE_SHARD = r"\A[^_]*_([^_]*)_"

MAP_COLUMNS = ("visitor_home_cbgs", "visitor_daytime_cbgs")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_month(name: Column | str) -> Column:
    """First day of the month named in a file name, or null."""
    return F.try_to_date(F.regexp_extract(_col(name), _FILE_DATE, 1), "yyyy-MM-dd")


def file_shard(name: Column | str) -> Column:
    """Integer between the first and second underscore of a file name."""
    return F.regexp_extract(_col(name), _FILE_SHARD, 1).try_cast("int")


def output_name(name: Column | str) -> Column:
    """File name less its final ``.gz``, used for per-file outputs."""
    return F.regexp_replace(_col(name), r"\.gz\z", "")


def month_label(month: Column | str) -> Column:
    """Two-digit month of a date."""
    return F.date_format(_col(month), "MM")


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp, whatever the session zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Normalise header case so raw files with upper-case headers align."""
    return df.toDF(*[c.lower() for c in df.columns])


def foot_rows(patterns: DataFrame) -> DataFrame:
    """Rows of foot-traffic files only; the filter reaches the Parquet scan."""
    return patterns.where(F.col("source_file").contains(FOOT_MARKER))


def in_months(month: Column | str, months: Iterable[str] | None) -> Column:
    """Predicate selecting the given months (``YYYY-MM``); all when None."""
    if months is None:
        return F.lit(True)
    wanted = [F.lit(f"{m}-01").cast("date") for m in months]
    return _col(month).isin(*wanted)


def scan_patterns(
    patterns: DataFrame,
    months: Iterable[str] | None = None,
    extra: Iterable[str] = (),
    dedupe: bool = True,
) -> DataFrame:
    """Typed pattern rows: foot files only, month and shard from the name.

    Rows repeating ``(source_file, line_no)`` are copies of one record and
    collapse to one; the de-duplication is a partial-then-final aggregation,
    so even a heavily repeated line is folded map-side before the shuffle.
    """
    cols = ["naics_code", "poi_cbg", *MAP_COLUMNS, *extra]
    rows = foot_rows(lowercase_columns(patterns)).select(
        "source_file",
        "line_no",
        file_month("source_file").alias("month"),
        file_shard("source_file").alias("shard"),
        *cols,
    )
    rows = rows.where(in_months("month", months))
    if dedupe:
        rows = rows.dropDuplicates(["source_file", "line_no"])
    return rows


def patterns_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foot-traffic pattern rows with month and shard, one row per file line."""
    return scan_patterns(tables.foot_patterns(spark, data_dir)).select(
        "source_file",
        "line_no",
        "month",
        "shard",
        "naics_code",
        "poi_cbg",
        "visitor_home_cbgs",
        "visitor_daytime_cbgs",
    )


def complete_rows(scanned: DataFrame, origin_column: str = "visitor_home_cbgs") -> DataFrame:
    """Rows holding an industry code, a destination and the chosen origin map."""
    return scanned.na.drop(subset=["naics_code", "poi_cbg", origin_column])


def read_pattern_csv(
    spark: SparkSession, path: str | list[str], name_filter: str = f"*{FOOT_MARKER}*"
) -> DataFrame:
    """Scan raw delivered pattern CSV files (gzipped or not) as text columns.

    Headers may use any case.  Map cells hold quoted JSON with doubled
    quotes, so the escape character is the quote itself.  The file name is
    attached from the scan metadata.  Files whose columns differ in order from
    the first one's stop the read with an error; read those on their own.
    """
    raw = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .option("enforceSchema", "false")
        .option("pathGlobFilter", name_filter)
        .csv(path)
    )
    raw = lowercase_columns(raw)
    raw = raw.withColumn("source_file", F.col("_metadata.file_name"))
    return raw


def read_places_csv(spark: SparkSession, path: str | list[str], name_filter: str = "*Places*") -> DataFrame:
    """Scan raw delivered places CSV files; compression is inferred from the name.

    The industry code stays text (leading zeros and ``.0`` forms unchanged),
    coordinates become doubles (unparsable values become null) and rows with
    missing values are kept.  Files must agree on the order of columns, or the
    read stops with an error.
    """
    raw = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("inferSchema", "false")
        .option("enforceSchema", "false")
        .option("pathGlobFilter", name_filter)
        .csv(path)
    )
    raw = lowercase_columns(raw)
    return raw.select(
        F.col("_metadata.file_name").alias("source_file"),
        *[c for c in raw.columns if c not in ("longitude", "latitude")],
        F.col("longitude").try_cast("double").alias("longitude"),
        F.col("latitude").try_cast("double").alias("latitude"),
    )


def with_line_numbers(raw: DataFrame) -> DataFrame:
    """Attach 1-based ``line_no`` per ``source_file`` in file order.

    Valid because each delivered file is read whole by one task (gzip and
    multi-line CSV are not split), so the scan's increasing row id follows
    the file's order; one file's rows are numbered within its own task.
    """
    ordered = raw.withColumn("_seq", F.monotonically_increasing_id())
    w = Window.partitionBy("source_file").orderBy("_seq")
    return ordered.withColumn("line_no", F.row_number().over(w).cast("bigint")).drop("_seq")


def land_pattern_csv(spark: SparkSession, raw_path: str, out_path: str, name_filter: str = f"*{FOOT_MARKER}*") -> DataFrame:
    """Land raw pattern CSV deliveries as the Parquet pattern table.

    Adds ``source_file`` and ``line_no`` and writes one Parquet folder per
    delivered file, so later jobs scan splittable, column-pruned data.
    Returns the landed table as read back.
    """
    landed = with_line_numbers(read_pattern_csv(spark, raw_path, name_filter))
    landed.write.mode("overwrite").partitionBy("source_file").parquet(out_path)
    return spark.read.parquet(out_path)
