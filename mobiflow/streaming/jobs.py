"""Incremental and streaming versions of the batch jobs.

All jobs are Structured Streaming queries with a checkpoint, triggered with
``availableNow`` so a scheduled run takes whatever has landed since the last
one and stops; stopping and restarting at any point resumes from the
checkpoint.  Each micro-batch's contribution is written to its own folder
(``streaming.batches``), and the products are associative re-aggregations of
those folders, so the final tables equal a full batch run.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from mobiflow.functions.geoids import flow_id, is_canadian, pad_origin
from mobiflow.functions.taxonomy import CATEGORIES
from mobiflow.operators import flows, supply
from mobiflow.operators.flows import FLOW_KEY
from mobiflow.plans.flows import FLOW_COLUMNS, HOME_MONTHS
from mobiflow.session import scratch_path
from mobiflow.sources import sinks, tables
from mobiflow.sources.patterns import file_month, foot_rows, in_months
from mobiflow.streaming.batches import last_batch, newest_by, read_batches, run_available, table_stream, write_batch
from mobiflow.streaming.lines import take_new_lines

LEDGER_PART = StructType(
    [
        StructField("file_name", StringType()),
        StructField("product", StringType()),
        StructField("data_month", DateType()),
        StructField("n_bytes", LongType()),
        StructField("landed_at", TimestampType()),
        StructField("deliveries", LongType()),
    ]
)

FLOW_PART = StructType(
    [
        StructField("month", DateType()),
        StructField("origin_cbg", StringType()),
        StructField("category", StringType()),
        StructField("poi_cbg", StringType()),
        StructField("visitor_count", LongType()),
    ]
)

COUNT_PART = StructType([StructField("GEOID", StringType())] + [StructField(c, LongType()) for c in CATEGORIES])

DELIVERY_PART = StructType(
    [
        StructField("product", StringType()),
        StructField("data_month", DateType()),
        StructField("file_name", StringType()),
        StructField("deliveries", LongType()),
        StructField("bytes", LongType()),
    ]
)


def _paths(spark: SparkSession, name: str, state_dir: str | None) -> str:
    return state_dir or scratch_path(spark, name)


# ---------------------------------------------------------------- ledger


def _first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per file name: its earliest delivery and the number of deliveries."""
    first = F.min_by(F.struct("product", "data_month", "n_bytes", "landed_at"), F.struct("landed_at", "n_bytes"))
    return deliveries.groupBy("file_name").agg(first.alias("f"), F.count("*").alias("deliveries")).select(
        "file_name", "f.product", "f.data_month", "f.n_bytes", "f.landed_at", "deliveries"
    )


def ledger(spark: SparkSession, state: str, before: int | None = None) -> DataFrame:
    """Taken files: first delivery of each file name and the deliveries skipped."""
    parts = read_batches(spark, f"{state}/ledger", LEDGER_PART, before)
    merged = parts.groupBy("file_name").agg(
        F.min_by(F.struct("product", "data_month", "n_bytes", "landed_at"), F.struct("landed_at", "n_bytes")).alias("f"),
        F.sum("deliveries").alias("deliveries"),
    )
    return merged.select(
        "file_name",
        "f.product",
        "f.data_month",
        "f.n_bytes",
        "f.landed_at",
        (F.col("deliveries") - 1).alias("skipped"),
    )


def ingest_new(spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Take each newly landed file exactly once and return the ledger.

    The delivery log is read as a stream; a re-delivery of a file already
    taken is only counted as skipped, whatever its size.
    """
    state = _paths(spark, "ingest", state_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(_first_deliveries(batch), f"{state}/ledger", batch_id)

    run_available(table_stream(spark, data_dir, "landed_files", max_files), on_batch, f"{state}/checkpoint")
    return ledger(spark, state)


# ------------------------------------------------------- incremental months


def _new_files(batch: DataFrame, spark: SparkSession, state: str, batch_id: int) -> DataFrame:
    """Files of this batch never taken by an earlier batch (replays included)."""
    taken = ledger(spark, state, before=batch_id).select("file_name")
    fresh = _first_deliveries(batch).join(taken, "file_name", "left_anti")
    return write_batch(fresh, f"{state}/ledger", batch_id)


def refresh_monthly_home(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    months: Iterable[str] = HOME_MONTHS,
    max_files: int | None = None,
) -> DataFrame:
    """Keep the monthly home-flow table current as pattern files land.

    After each batch, the months touched by newly taken files are recomputed
    from every taken file and replace those months in the table.
    """
    state = _paths(spark, "monthly-incremental", state_dir)
    table = f"{state}/od_monthly_home"
    months = tuple(months)
    patterns = tables.foot_patterns(spark, data_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_files(batch, spark, state, batch_id)
        touched_rows = (
            fresh.select(file_month("file_name").alias("month"))
            .where(in_months("month", months))
            .distinct()
            .collect()
        )
        touched = [r["month"].strftime("%Y-%m") for r in touched_rows]
        if not touched:
            return
        taken = ledger(spark, state).select(F.col("file_name").alias("source_file"))
        visible = patterns.join(taken, "source_file", "left_semi")
        sinks.write_by_month(flows.od_monthly(visible, touched).select(*FLOW_COLUMNS), table, months=touched)

    run_available(table_stream(spark, data_dir, "landed_files", max_files), on_batch, f"{state}/checkpoint")
    try:
        return sinks.read_by_month(spark, table).select(*FLOW_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], StructType(FLOW_PART.fields + [StructField("id", StringType())]))


def refresh_poi_totals(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Keep block group totals current, adding only newly landed places files.

    Each batch merges its counts into the totals before it and writes the result
    as the next version of the totals, so a read takes one version and a replayed
    batch changes nothing.
    """
    state = _paths(spark, "poi-incremental", state_dir)
    totals = f"{state}/totals"
    places = tables.poi_places(spark, data_dir)
    shapes = tables.block_group_shapes(spark, data_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_files(batch, spark, state, batch_id).select(F.col("file_name").alias("source_file"))
        added = places.join(fresh, "source_file", "left_semi")
        counts = supply.wide_counts(supply.located_places(added, shapes), ["GEOID"])
        merged = _sum_counts(last_batch(spark, totals, COUNT_PART, before=batch_id).unionByName(counts))
        write_batch(merged, totals, batch_id)

    run_available(table_stream(spark, data_dir, "landed_files", max_files), on_batch, f"{state}/checkpoint")
    return last_batch(spark, totals, COUNT_PART)


def _sum_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("GEOID").agg(*[F.sum(c).cast("bigint").alias(c) for c in CATEGORIES])


# --------------------------------------------------------------- streams


def stream_monthly_home(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    months: Iterable[str] = HOME_MONTHS,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain monthly home flows as pattern rows arrive.

    Copies of a file line count once, even across batches: the state keeps the
    ranges of lines taken from each file.  Months stay open, so late rows are
    never dropped.  Each batch adds its sums to the last totals of the months it
    touches and stores them as those months' next version.
    """
    state = _paths(spark, "monthly-stream", state_dir)
    months = tuple(months)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = flows.usable_rows(batch, months=months, dedupe=False)
        fresh = take_new_lines(rows, foot_rows(batch), f"{state}/lines", batch_id)
        entries = flows.explode_visits(fresh).where(~is_canadian("origin"))
        part = entries.withColumn("origin_cbg", pad_origin("origin")).groupBy(*FLOW_KEY).agg(F.sum("visitor_count").alias("visitor_count"))
        part = write_batch(part, f"{state}/parts", batch_id, by=("month",))
        before = newest_by(spark, f"{state}/totals", FLOW_PART, "month", before=batch_id)
        touched = before.join(F.broadcast(part.select("month").distinct()), "month", "left_semi")  # a few months
        totals = touched.unionByName(part).groupBy(*FLOW_KEY).agg(F.sum("visitor_count").alias("visitor_count"))
        write_batch(totals, f"{state}/totals", batch_id, by=("month",))

    run_available(table_stream(spark, data_dir, "foot_patterns", max_files), on_batch, f"{state}/checkpoint")
    totals = newest_by(spark, f"{state}/totals", FLOW_PART, "month")
    return totals.withColumn("id", flow_id("origin_cbg", "category", "poi_cbg")).select(*FLOW_COLUMNS)


def stream_poi_totals(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Maintain block group place counts as listings arrive.

    The listing stream is joined to the static block group table per batch
    (stream-static join); each batch appends its counts per block group.
    """
    state = _paths(spark, "poi-stream", state_dir)
    shapes = tables.block_group_shapes(spark, data_dir)
    located = supply.located_places(table_stream(spark, data_dir, "poi_places", max_files), shapes)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(supply.wide_counts(batch, ["GEOID"]), f"{state}/counts", batch_id)

    run_available(located, on_batch, f"{state}/checkpoint")
    return _sum_counts(read_batches(spark, f"{state}/counts", COUNT_PART))


def stream_deliveries_by_month(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files: int | None = None,
    close_days: int = 90,
) -> DataFrame:
    """Count deliveries per product and covered month as they land.

    A month closes ``close_days`` after it ends: deliveries landing later
    are dropped as too late.  The cut-off is a property of each row, so the
    result does not depend on arrival order.
    """
    state = _paths(spark, "deliveries-stream", state_dir)
    stream = table_stream(spark, data_dir, "landed_files", max_files)
    closes = (F.unix_date(F.add_months("data_month", 1)).cast("long") + close_days) * 86400
    counted = stream.where(F.unix_seconds("landed_at") < closes)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("product", "data_month", "file_name").agg(
            F.count("*").alias("deliveries"), F.sum("n_bytes").alias("bytes")
        )
        write_batch(part, f"{state}/parts", batch_id)

    run_available(counted, on_batch, f"{state}/checkpoint")
    parts = read_batches(spark, f"{state}/parts", DELIVERY_PART)
    return parts.groupBy("product", "data_month").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count_distinct("file_name").alias("files"),
        F.sum("bytes").alias("bytes"),
    )
