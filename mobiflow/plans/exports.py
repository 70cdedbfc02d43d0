"""Jobs that write their products and read them back.

Each job writes under a fresh folder of the cluster's shared folder
(``spark.checkpoint.dir``) unless an output path is given, and returns the
rows read back from what it wrote, so the result reflects the files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from mobiflow.functions.geoids import flow_id, is_canadian
from mobiflow.functions.taxonomy import CATEGORIES, SERVICES
from mobiflow.operators import flows
from mobiflow.operators.metro import coverage, same_area_flows
from mobiflow.plans import flows as flow_jobs
from mobiflow.plans import metro as metro_jobs
from mobiflow.plans import supply as supply_jobs
from mobiflow.session import scratch_path
from mobiflow.sources import sinks, tables
from mobiflow.sources.patterns import file_month, in_months, output_name

EXPORT_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("visitor_count", LongType()),
        StructField("poi_cbg", StringType()),
        StructField("visitor_home_cbgs", StringType()),
        StructField("category", StringType()),
    ]
)

SHARD_FILE_SCHEMA = StructType(
    [
        StructField("origin_cbg", StringType()),
        StructField("category", StringType()),
        StructField("poi_cbg", StringType()),
        StructField("visitor_count", LongType()),
    ]
)


def build_monthly_home(
    spark: SparkSession,
    data_dir: str,
    out_path: str,
    months: Iterable[str] = flow_jobs.HOME_MONTHS,
    origin_column: str = flows.HOME,
) -> DataFrame:
    """Write the monthly flows of ``months`` into a month-partitioned table.

    Home origins by default; pass ``flows.DAYTIME`` for daytime origins.
    Only the months run are replaced; rerunning a month rewrites it with the
    same rows.  Returns the table as read back.
    """
    months = tuple(months)
    out = flows.od_monthly(tables.foot_patterns(spark, data_dir), months, origin_column)
    sinks.write_by_month(out.select(*flow_jobs.FLOW_COLUMNS), out_path, months=months)
    return sinks.read_by_month(spark, out_path).select(*flow_jobs.FLOW_COLUMNS)


def build_intra_msa(
    spark: SparkSession, data_dir: str, out_path: str, months: tuple[str, ...] = flow_jobs.HOME_MONTHS
) -> DataFrame:
    """Write the intra-metro home flows partitioned by month; return coverage.

    The county lookup is built once for all months; the coverage report
    (areas, rows and visitors per month) is computed from the written table.
    """
    sinks.write_by_month(metro_jobs.od_intra_msa(spark, data_dir, months), out_path, months=months)
    return coverage(sinks.read_by_month(spark, out_path))


def write_quarantine(spark: SparkSession, data_dir: str, out_path: str, months: Iterable[str] | None = None) -> DataFrame:
    """Write the rows the home-flow job sets aside, partitioned by month.

    Months that are named lose the rows of earlier runs, even if none is set aside now.
    """
    bad = flow_jobs.quarantined_rows(spark, data_dir, months)
    sinks.write_by_month(bad, out_path, months=months or ())
    return sinks.read_by_month(spark, out_path)


def home_flow_table(
    spark: SparkSession, data_dir: str, out_path: str | None = None, months: Iterable[str] = flow_jobs.HOME_MONTHS
) -> DataFrame:
    """Write the monthly home flows and, beside them, the rows set aside; return the flows.

    The folder gets a month-partitioned table ``flows`` and one ``quarantine``.
    """
    path = out_path or scratch_path(spark, "home-flows")
    months = tuple(months)
    write_quarantine(spark, data_dir, f"{path}/quarantine", months)
    return build_monthly_home(spark, data_dir, f"{path}/flows", months)


def daytime_flow_table(
    spark: SparkSession, data_dir: str, out_path: str | None = None, months: Iterable[str] = flow_jobs.DAYTIME_MONTHS
) -> DataFrame:
    """Write the monthly daytime flows as a month-partitioned table and read it back."""
    path = out_path or scratch_path(spark, "daytime-flows")
    return build_monthly_home(spark, data_dir, path, months, flows.DAYTIME)


def intra_metro_table(
    spark: SparkSession, data_dir: str, out_path: str | None = None, months: tuple[str, ...] = flow_jobs.HOME_MONTHS
) -> DataFrame:
    """Write the flows within large metros and their coverage report; return the flows.

    The folder gets a month-partitioned table ``flows`` and a small ``coverage``.
    """
    path = out_path or scratch_path(spark, "intra-metro-flows")
    report = build_intra_msa(spark, data_dir, f"{path}/flows", months)
    report.coalesce(1).write.mode("overwrite").parquet(f"{path}/coverage")
    return sinks.read_by_month(spark, f"{path}/flows").select(*metro_jobs.INTRA_COLUMNS)


def _file_products(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as one output per delivered file and read them all back."""
    sinks.write_per_file(rows.withColumn("out_name", output_name("source_file")), path, fmt="parquet")
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def home_flow_files(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the partial home flows of each delivered file and read them back."""
    return _file_products(spark, flow_jobs.od_shard_home(spark, data_dir), out_path or scratch_path(spark, "home-files"))


def daytime_flow_files(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the partial daytime flows of each delivered file and read them back."""
    path = out_path or scratch_path(spark, "daytime-files")
    return _file_products(spark, flow_jobs.od_shard_daytime(spark, data_dir), path)


def place_count_files(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the block group counts of each places file and read them back."""
    path = out_path or scratch_path(spark, "place-files")
    return _file_products(spark, supply_jobs.poi_counts_by_shard(spark, data_dir), path)


def od_monthly_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Monthly home flows as one headed CSV per month, in the legacy column order."""
    path = out_path or scratch_path(spark, "monthly-export")
    home = flow_jobs.od_monthly_home(spark, data_dir)
    export = home.select(
        "month", "id", "visitor_count", "poi_cbg", F.col("origin_cbg").alias("visitor_home_cbgs"), "category"
    )
    sinks.write_month_csv(export, path, "id")
    back = sinks.read_month_csv(spark, path, EXPORT_SCHEMA)
    return back.select("month", "id", "visitor_count", "poi_cbg", "visitor_home_cbgs", "category")


def write_shard_files(spark: SparkSession, data_dir: str, path: str, origin_column: str = flows.HOME) -> None:
    """First stage of the two-stage route: one CSV per delivered file."""
    shards = flows.shard_flows(tables.foot_patterns(spark, data_dir), origin_column)
    out = shards.select(output_name("source_file").alias("out_name"), *[f.name for f in SHARD_FILE_SCHEMA])
    sinks.write_per_file(out, path)


def monthly_from_shard_files(
    spark: SparkSession, path: str, months: Iterable[str] = flow_jobs.HOME_MONTHS, tasks: int | None = None
) -> DataFrame:
    """Second stage: read the per-file CSVs of the chosen months together.

    The month comes from each file's name (year included) and selects
    folders by partition pruning; a month without files gives no rows.
    ``tasks`` sets how many tasks sum the flows.
    """
    shards = (
        spark.read.schema(StructType(SHARD_FILE_SCHEMA.fields + [StructField("out_name", StringType())]))
        .option("header", "true")
        .option("escape", '"')
        .csv(path)
    )
    shards = shards.withColumn("month", file_month("out_name")).where(in_months("month", tuple(months)))
    shards = shards.where(~is_canadian("origin_cbg"))
    if tasks:
        shards = shards.repartition(tasks, *flows.FLOW_KEY)
    out = (
        shards.groupBy(*flows.FLOW_KEY)
        .agg(F.sum("visitor_count").alias("visitor_count"))
    )
    return out.withColumn("id", flow_id("origin_cbg", "category", "poi_cbg")).select(*flow_jobs.FLOW_COLUMNS)


def od_monthly_from_shards(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Monthly home flows through the per-file partial files."""
    path = out_path or scratch_path(spark, "shard-flows")
    write_shard_files(spark, data_dir, f"{path}/files")
    tasks = flows.map_tasks(tables.foot_patterns(spark, data_dir), flow_jobs.HOME_MONTHS)
    merged = monthly_from_shard_files(spark, f"{path}/files", tasks=tasks)
    sinks.write_by_month(merged, f"{path}/months", months=flow_jobs.HOME_MONTHS)
    return sinks.read_by_month(spark, f"{path}/months").select(*flow_jobs.FLOW_COLUMNS)


def write_poi_totals(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write block group totals as one headed CSV and read them back."""
    out_path = out_path or scratch_path(spark, "place-totals")
    totals = supply_jobs.poi_totals(spark, data_dir)
    sinks.write_single_csv(totals, out_path, ["GEOID"])
    schema = StructType([StructField("GEOID", StringType())] + [StructField(c, LongType()) for c in CATEGORIES])
    return spark.read.schema(schema).option("header", "true").csv(out_path)


def write_poi_counts_by_file(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Per-file block group counts, one CSV per places file."""
    counts = supply_jobs.poi_counts_by_shard(spark, data_dir)
    sinks.write_per_file(counts.withColumn("out_name", output_name("source_file")).drop("source_file"), out_path)


def _release_columns(product: str) -> list[str]:
    """Columns of a release file, in order; the origin is named for what it is."""
    origin = flows.DAYTIME if product.startswith("daytime") else flows.HOME
    if product.endswith("_metro"):
        return ["poi_cbg", "category", origin, "visitor_count", "msa", "id"]
    return ["id", "visitor_count", "poi_cbg", origin, "category"]


def publish_release(
    spark: SparkSession, data_dir: str, out_path: str, taxonomy: dict[str, tuple[str, ...]], months: tuple[str, ...]
) -> None:
    """Write a whole release under a caller's taxonomy, as headed CSV files.

    The folders ``home`` and ``daytime`` get one file per month with all flows,
    ``home_metro`` and ``daytime_metro`` one with those inside a large metro, and
    ``places`` one file with the places of each kind per block group.
    """
    lookup = metro_jobs.msa_county_lookup(spark, data_dir)
    for product, origin in (("home", flows.HOME), ("daytime", flows.DAYTIME)):
        table = scratch_path(spark, f"release-{product}")  # both exports read it, so flows are summed once
        sinks.write_by_month(flows.od_monthly(tables.foot_patterns(spark, data_dir), months, origin, taxonomy), table, months=months)
        full = sinks.read_by_month(spark, table)
        for name, rows in ((product, full), (f"{product}_metro", same_area_flows(full, lookup))):
            named = rows.withColumnRenamed("origin_cbg", origin).select("month", *_release_columns(name))
            sinks.write_month_csv(named, f"{out_path}/{name}", "id")
    sinks.write_single_csv(supply_jobs.poi_totals(spark, data_dir, taxonomy), f"{out_path}/places", ["GEOID"])


def read_release(spark: SparkSession, path: str) -> DataFrame:
    """All flows of a release with their ``product`` and ``month``; ``msa`` is null in the full products."""
    parts = []
    for product in ("home", "daytime", "home_metro", "daytime_metro"):
        columns = _release_columns(product)
        schema = StructType([StructField(c, LongType() if c == "visitor_count" else StringType()) for c in columns])
        rows = sinks.read_month_csv(spark, f"{path}/{product}", schema)
        rows = rows.withColumnsRenamed({flows.HOME: "origin_cbg", flows.DAYTIME: "origin_cbg"}).withColumn("product", F.lit(product))
        parts.append(rows if "msa" in columns else rows.withColumn("msa", F.lit(None).cast("string")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("product", "month", "origin_cbg", "category", "poi_cbg", "visitor_count", "msa", "id")


def mobility_release(
    spark: SparkSession,
    data_dir: str,
    out_path: str | None = None,
    taxonomy: dict[str, tuple[str, ...]] = SERVICES,
    months: tuple[str, ...] = flow_jobs.HOME_MONTHS,
) -> DataFrame:
    """Publish flows and place counts by kind of service, and read the flows back."""
    path = out_path or scratch_path(spark, "release")
    publish_release(spark, data_dir, path, taxonomy, months)
    return read_release(spark, path)
