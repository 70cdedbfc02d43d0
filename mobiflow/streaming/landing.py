"""Landing of raw CSV deliveries: each new file goes into a stored table once.

A file stream watches the landing folder and remembers in its checkpoint what it
has seen.  A ledger of taken names stands beside it, because a file may be
delivered again in another folder: a name is taken once, whatever comes later
under it.  A batch that stops half-way is repeated as a whole and replaces what
it had written, so restarts neither lose nor repeat lines.

The stored tables have the names and columns that the flow and supply jobs read,
so ``tables_dir`` serves them as their data folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.sources.patterns import FOOT_MARKER, read_pattern_csv, with_line_numbers
from mobiflow.sources.tables import table_path
from mobiflow.streaming.batches import read_batches, run_available, write_batch

PATTERN_COLUMNS = {
    "placekey": "string", "location_name": "string", "naics_code": "string", "poi_cbg": "string",
    "visitor_home_cbgs": "string", "visitor_daytime_cbgs": "string", "raw_visit_counts": "bigint",
    "raw_visitor_counts": "bigint", "date_range_start": "timestamp", "date_range_end": "timestamp",
}
PLACE_COLUMNS = {
    "placekey": "string", "location_name": "string", "naics_code": "string", "longitude": "double", "latitude": "double",
}
PLACES_MARKER = "Places"

# Stored table of each product, and its columns beside source_file and line_no.
PRODUCTS = {"patterns": ("foot_patterns", PATTERN_COLUMNS), "places": ("poi_places", PLACE_COLUMNS)}
TAKEN = "file_name string, product string, path string"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _product(name: Column) -> Column:
    """Product of a file by its name; null for files that are not landed."""
    return F.when(name.contains(FOOT_MARKER), "patterns").when(name.contains(PLACES_MARKER), "places")


def _typed(raw: DataFrame, columns: dict[str, str]) -> DataFrame:
    """The wanted columns; empty text and unreadable numbers become null."""
    given = [
        F.nullif(F.col(name), F.lit("")).try_cast(kind).alias(name) if name in raw.columns else F.lit(None).cast(kind).alias(name)
        for name, kind in columns.items()
    ]
    return raw.select("source_file", "line_no", *given)


@contextmanager
def _grouped_listing(spark: SparkSession) -> Iterator[None]:
    """Let each task look up many files; by default Spark starts a task for every file of a batch."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def taken_files(spark: SparkSession, tables_dir: str, before: int | None = None) -> DataFrame:
    """``file_name, product, path`` of every file taken so far."""
    schema = spark.createDataFrame([], TAKEN).schema
    return read_batches(spark, f"{tables_dir.rstrip('/')}/taken-files", schema, before)


def land_new_files(
    spark: SparkSession, raw_dir: str, tables_dir: str, max_files: int | None = None, max_bytes: int | None = None
) -> None:
    """Add the lines of new patterns and places files in ``raw_dir`` to the stored tables.

    Subfolders are searched too.  Patterns files have ``Foot`` in their name and
    places files ``Places``; others are left alone.  Headers may use any case;
    ``line_no`` is the position of a line in its file, from 1.  ``max_files``
    or ``max_bytes`` limits how much one batch takes.  A batch has costs of its own,
    so many small files need a limit in bytes.  Files of one batch and product must
    agree on the order of their columns, or the run stops with an error.
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", "true")
    )
    if max_files:
        files = files.option("maxFilesPerTrigger", str(max_files))
    if max_bytes:
        files = files.option("maxBytesPerTrigger", str(max_bytes))
    name = F.regexp_extract("path", r"([^/]+)\z", 1)
    arrived = files.load(raw_dir).select(name.alias("file_name"), _product(name).alias("product"), "path").where("product is not null")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        known = taken_files(spark, tables_dir, before=batch_id).select("file_name")
        fresh = batch.groupBy("file_name", "product").agg(F.min("path").alias("path")).join(known, "file_name", "left_anti")
        fresh = write_batch(fresh.select("file_name", "product", "path"), f"{tables_dir.rstrip('/')}/taken-files", batch_id)
        paths: dict[str, list[str]] = {}
        for row in fresh.collect():  # the paths of one batch, as the file source itself lists them
            paths.setdefault(row["product"], []).append(row["path"])
        for product, found in paths.items():
            table, columns = PRODUCTS[product]
            lines = with_line_numbers(read_pattern_csv(spark, sorted(found), name_filter="*"))
            write_batch(_typed(lines, columns), table_path(tables_dir, table), batch_id)

    with _grouped_listing(spark):
        run_available(arrived, on_batch, f"{tables_dir.rstrip('/')}/landing-checkpoint")


def landed_lines(spark: SparkSession, tables_dir: str, product: str) -> DataFrame:
    """All landed lines of ``patterns`` or ``places``; empty before the first file."""
    table, columns = PRODUCTS[product]
    fields = {"source_file": "string", "line_no": "bigint", **columns}
    try:
        return spark.read.parquet(table_path(tables_dir, table)).select(*fields)
    except AnalysisException:
        return spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in fields.items()))
