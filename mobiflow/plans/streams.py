"""Incremental and streaming jobs, run to completion over what has landed.

Each call keeps its progress and state under a fresh folder of the shared
folder, so it processes the whole landed history; a scheduler passes a fixed
``state_dir`` to the functions in ``mobiflow.streaming.jobs`` to resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mobiflow.plans.flows import FLOW_COLUMNS
from mobiflow.plans.supply import WIDE_COLUMNS
from mobiflow.streaming import jobs


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger of landed files, each taken once at its first delivery."""
    return jobs.ingest_new(spark, data_dir).select(
        "file_name", "product", "data_month", "n_bytes", "landed_at", "skipped"
    )


def od_monthly_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly home flows kept current as pattern files land."""
    return jobs.refresh_monthly_home(spark, data_dir).select(*FLOW_COLUMNS)


def poi_totals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block group totals kept current as places files land."""
    return jobs.refresh_poi_totals(spark, data_dir).select(*WIDE_COLUMNS)


def od_monthly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly home flows maintained from a stream of pattern rows."""
    return jobs.stream_monthly_home(spark, data_dir).select(*FLOW_COLUMNS)


def poi_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block group totals maintained from a stream of listings."""
    return jobs.stream_poi_totals(spark, data_dir).select(*WIDE_COLUMNS)


def deliveries_by_month_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per product and covered month, each month closing 90 days after it ends."""
    return jobs.stream_deliveries_by_month(spark, data_dir).select(
        "product", "data_month", "deliveries", "files", "bytes"
    )
