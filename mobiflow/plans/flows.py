"""Flow jobs over the landed pattern table.

Each function takes the session and the folder holding the landed tables and
returns the job's result as a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.functions.geoids import county_of, normalize_cbg, unpadded
from mobiflow.functions.taxonomy import DEFAULT_TAXONOMY, LEGACY_TAXONOMY, category_of, naics_prefix
from mobiflow.operators import flows
from mobiflow.sources import patterns as pat
from mobiflow.sources import tables

# Months each monthly job covers.
HOME_MONTHS = ("2019-01", "2019-02", "2019-03", "2019-04", "2019-05")
DAYTIME_MONTHS = ("2019-01",)

# What tells one delivered line from another; rows that agree in it are copies.
LINE = ["source_file", "line_no"]

FLOW_COLUMNS = ("month", "origin_cbg", "category", "poi_cbg", "visitor_count", "id")
SHARD_COLUMNS = ("source_file", "shard", "month", "origin_cbg", "category", "poi_cbg", "visitor_count")


def _patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.foot_patterns(spark, data_dir)


def _raw_rows(spark: SparkSession, data_dir: str, months: Iterable[str] | None = None) -> DataFrame:
    """Foot-traffic rows with their copies, which jobs drop once they have filtered the rows."""
    return pat.scan_patterns(_patterns(spark, data_dir), months, dedupe=False)


def od_monthly_home(spark: SparkSession, data_dir: str, months: tuple[str, ...] = HOME_MONTHS) -> DataFrame:
    """Monthly home-origin flows, repeated origins summed, default taxonomy."""
    return flows.od_monthly(_patterns(spark, data_dir), months).select(*FLOW_COLUMNS)


def od_monthly_daytime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly daytime-origin flows for January 2019."""
    out = flows.od_monthly(_patterns(spark, data_dir), DAYTIME_MONTHS, flows.DAYTIME)
    return out.select(*FLOW_COLUMNS)


def od_monthly_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical numbers: last value per file wins and prefix 449 is lost."""
    out = flows.od_monthly_last_value(_patterns(spark, data_dir), HOME_MONTHS, taxonomy=LEGACY_TAXONOMY)
    return out.select(*FLOW_COLUMNS)


def od_monthly_legacy_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed flows under the legacy taxonomy, isolating the lost sector."""
    out = flows.od_monthly(_patterns(spark, data_dir), HOME_MONTHS, taxonomy=LEGACY_TAXONOMY)
    return out.select(*FLOW_COLUMNS)


def od_shard_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file partial home flows, Canadian origins kept."""
    return flows.shard_flows(_patterns(spark, data_dir)).select(*SHARD_COLUMNS)


def od_shard_daytime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file partial daytime flows, Canadian origins kept."""
    return flows.shard_flows(_patterns(spark, data_dir), flows.DAYTIME).select(*SHARD_COLUMNS)


def od_unaggregated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged map entries per file group, with null rows for all-empty groups."""
    out = flows.unaggregated_entries(_patterns(spark, data_dir))
    return out.select("source_file", "poi_cbg", "category", "origin_cbg", "visitor_count")


def visitor_map_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-value and summed counts of each origin within a file group."""
    return flows.merged_maps(_patterns(spark, data_dir))


def visitor_map_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined map text per file, raw destination and category."""
    rows = pat.complete_rows(_raw_rows(spark, data_dir)).where(category_of("naics_code").isNotNull())
    return flows.joined_map_text(rows.dropDuplicates(LINE))


def visitor_map_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of every strictly parsed home map."""
    return flows.map_entries(pat.patterns_scan(spark, data_dir))


def visitor_map_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cells that fail strict parsing, per row and column."""
    return flows.map_rejects(_raw_rows(spark, data_dir)).dropDuplicates([*LINE, "column"])


def quarantined_rows(spark: SparkSession, data_dir: str, months: Iterable[str] | None = None) -> DataFrame:
    """Rows set aside by the home-flow job, with their month and the reason."""
    return flows.quarantine_reasons(_raw_rows(spark, data_dir, months)).dropDuplicates(LINE)


def od_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows set aside by the home-flow job, with the reason."""
    return quarantined_rows(spark, data_dir).select("source_file", "line_no", "reason")


def patterns_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed foot-traffic rows, one per file line."""
    return pat.patterns_scan(spark, data_dir)


def patterns_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned rows holding industry code, destination and home map."""
    out = pat.complete_rows(_raw_rows(spark, data_dir))
    return out.select(*LINE, "month", "naics_code", "poi_cbg", "visitor_home_cbgs").dropDuplicates(LINE)


def naics_categories(spark: SparkSession, data_dir: str, taxonomy: dict = DEFAULT_TAXONOMY) -> DataFrame:
    """Category of every distinct industry code seen in the patterns."""
    codes = _patterns(spark, data_dir).select("naics_code").where(F.col("naics_code").isNotNull()).distinct()
    return codes.select(
        "naics_code",
        naics_prefix("naics_code").alias("prefix"),
        category_of("naics_code", taxonomy).alias("category"),
    )


def naics_categories_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry-code categories under the legacy taxonomy."""
    return naics_categories(spark, data_dir, LEGACY_TAXONOMY)


def geoid_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct destination code text with its normalised form."""
    codes = _patterns(spark, data_dir).select("poi_cbg").where(F.col("poi_cbg").isNotNull()).distinct()
    cbg = normalize_cbg("poi_cbg")
    return codes.select(
        "poi_cbg",
        cbg.alias("cbg"),
        county_of(cbg).alias("county"),
        unpadded(cbg).alias("unpadded"),
        cbg.isNotNull().alias("valid"),
    )


def unmapped_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry prefixes the default taxonomy drops, with rows and visits."""
    scanned = pat.scan_patterns(_patterns(spark, data_dir), extra=("raw_visit_counts",))
    return flows.unmapped_prefixes(scanned)


def file_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, label, shard and output name of each foot-traffic file."""
    rows = pat.foot_rows(_patterns(spark, data_dir)).select("source_file", "line_no")
    per_file = rows.groupBy("source_file").agg(F.count_distinct("line_no").alias("n_rows"))
    month = pat.file_month("source_file")
    return per_file.select(
        "source_file",
        month.alias("month"),
        pat.month_label(month).alias("month_label"),
        pat.file_shard("source_file").alias("shard"),
        pat.output_name("source_file").alias("out_name"),
        "n_rows",
    )


def late_pattern_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose covered month differs from the month in their file name."""
    scanned = pat.scan_patterns(_patterns(spark, data_dir), extra=("date_range_start", "placekey"))
    row_month = pat.utc_month("date_range_start")
    return (
        scanned.select("source_file", "line_no", "month", row_month.alias("row_month"), "placekey")
        .where(F.col("row_month") != F.col("month"))
    )


def duplicate_pattern_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """File lines ingested twice, and places listed twice within one file."""
    rows = _patterns(spark, data_dir).select("source_file", "line_no", "placekey")
    same_line = (
        rows.groupBy("source_file", "line_no")
        .agg(F.count("*").alias("n"), F.first("placekey").alias("placekey"))
        .where(F.col("n") > 1)
        .select(F.lit("same_line").alias("kind"), "source_file", "line_no", "placekey", "n")
    )
    same_place = (
        rows.groupBy("source_file", "placekey")
        .agg(F.count_distinct("line_no").alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.lit("same_place").alias("kind"),
            "source_file",
            F.lit(None).cast("bigint").alias("line_no"),
            "placekey",
            "n",
        )
    )
    return same_line.unionByName(same_place)
