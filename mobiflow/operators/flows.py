"""Origin-destination (OD) flows from visitor maps.

Plan shape of a monthly job, whatever the scale::

    scan (pruned columns, Foot filter pushed down)
      -> classify, normalise destination               (row-local, codegen)
      -> drop rows without category or destination     (before any shuffle)
      -> de-duplicate (source_file, line_no)           (exchange 1, partial agg)
      -> parse map, drop malformed, explode entries    (even post-shuffle tasks)
      -> partial sum per month/origin/category/dest    (map-side combine)
      -> final sum                                     (exchange 2)

Only candidate rows reach the first exchange, and the second exchange
carries pre-aggregated flows.  A hot destination (a large mall) spreads over
its many origins in the flow key, and its repeated keys are combined
map-side, so no task receives an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.functions.geoids import flow_id, is_canadian, normalize_cbg, origin_as_given, pad_origin
from mobiflow.functions.taxonomy import DEFAULT_TAXONOMY, category_of, naics_prefix
from mobiflow.functions.visitor_maps import is_malformed, is_visitor_map, parse_visitor_map, read_visitor_map
from mobiflow.sources.patterns import scan_patterns

HOME = "visitor_home_cbgs"
DAYTIME = "visitor_daytime_cbgs"

FLOW_KEY = ("month", "origin_cbg", "category", "poi_cbg")

# File lines whose map entries one task holds when sums are kept per file.
LINES_PER_TASK = 25_000


def map_tasks(patterns: DataFrame, months: Iterable[str] | None = None) -> int:
    """Number of tasks for the maps of these months' lines, so that a task's share stays the same size.

    A line's text becomes many entries that need far more memory, which Spark
    cannot tell from the bytes that it shuffles.  Counting reads file names only.
    """
    lines = scan_patterns(patterns, months=months, dedupe=False).count()
    return max(patterns.sparkSession.sparkContext.defaultParallelism, ceil(lines / LINES_PER_TASK))


def usable_rows(
    patterns: DataFrame,
    origin_column: str = HOME,
    taxonomy: dict = DEFAULT_TAXONOMY,
    months: Iterable[str] | None = None,
    dedupe: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Pattern rows that can contribute flows, with their parsed visitor map.

    A row is usable when it comes from a foot-traffic file, its industry code
    maps to a category, its destination normalises to a 12-digit CBG and its
    chosen origin map is strict JSON.  Columns: ``source_file, line_no,
    month, shard, category, poi_cbg, visits``.  Copies of a file line are
    removed after the cheap row-local filters and before the map is parsed,
    so the exchange carries only candidate rows and parsing runs in the
    post-shuffle tasks, spread evenly by ``(source_file, line_no)``; ``tasks``
    sets their number.
    """
    rows = scan_patterns(patterns, months=months, dedupe=False)
    rows = rows.select(
        "source_file",
        "line_no",
        "month",
        "shard",
        category_of("naics_code", taxonomy).alias("category"),
        normalize_cbg("poi_cbg").alias("poi_cbg"),
        F.col(origin_column).alias("_text"),
    ).where(
        F.col("category").isNotNull()
        & F.col("poi_cbg").isNotNull()
        & F.col("_text").isNotNull()
        & F.col("month").isNotNull()
    )
    if dedupe:
        rows = rows.dropDuplicates(["source_file", "line_no"])
    if tasks:
        rows = rows.repartition(tasks, "source_file", "line_no")
    return rows.where(is_visitor_map("_text")).withColumn("visits", read_visitor_map("_text")).drop("_text")


def explode_visits(rows: DataFrame) -> DataFrame:
    """One row per map entry: its ``position``, ``origin`` as given and ``visitor_count``.

    The outer form is used because the optimizer guards the inner one with a
    filter on the map, which would parse every map again.
    """
    keep = [c for c in rows.columns if c != "visits"]
    entries = rows.select(*keep, F.posexplode_outer("visits").alias("position", "origin", "visitor_count"))
    return entries.where(F.col("origin").isNotNull())


def _entry_order() -> Column:
    """Order of entries in a file: by line, then by position in the line's map.

    One number, so that the aggregation can hash; a map has far fewer than
    2^20 entries, since its keys are block groups.
    """
    return F.shiftleft("line_no", 20) + F.col("position")


def monthly_flows(entries: DataFrame) -> DataFrame:
    """Sum US-origin entries per month, origin, category and destination."""
    flows = (
        entries.where(~is_canadian("origin"))
        .withColumn("origin_cbg", pad_origin("origin"))
        .groupBy(*FLOW_KEY)
        .agg(F.sum("visitor_count").alias("visitor_count"))
    )
    return flows.withColumn("id", flow_id("origin_cbg", "category", "poi_cbg"))


def pair_flows(
    patterns: DataFrame,
    months: Iterable[str] | None,
    origin_column: str = HOME,
    taxonomy: dict = DEFAULT_TAXONOMY,
) -> DataFrame:
    """Monthly visitors per origin and destination, all categories together.

    Equal to summing the monthly flows over categories, but aggregated from
    the map entries directly, which saves the category-level shuffle for
    jobs that never look at categories.
    """
    entries = explode_visits(usable_rows(patterns, origin_column, taxonomy, months))
    return (
        entries.where(~is_canadian("origin"))
        .withColumn("origin_cbg", pad_origin("origin"))
        .groupBy("month", "origin_cbg", "poi_cbg")
        .agg(F.sum("visitor_count").alias("visitor_count"))
    )


def od_monthly(
    patterns: DataFrame,
    months: Iterable[str] | None,
    origin_column: str = HOME,
    taxonomy: dict = DEFAULT_TAXONOMY,
) -> DataFrame:
    """Monthly flows with repeated origins summed (the default mode)."""
    rows = usable_rows(patterns, origin_column, taxonomy, months)
    return monthly_flows(explode_visits(rows))


def last_value_entries(
    patterns: DataFrame,
    months: Iterable[str] | None,
    origin_column: str = HOME,
    taxonomy: dict = DEFAULT_TAXONOMY,
) -> DataFrame:
    """Per file, destination, category and origin: the count of the last row.

    Reproduces the historical splice of maps within a file, where a repeated
    origin keeps the value of the row with the largest line number.  Copies
    of a line carry equal counts, so no separate de-duplication is needed.
    """
    rows = usable_rows(patterns, origin_column, taxonomy, months, dedupe=False)
    entries = explode_visits(rows)
    return entries.groupBy("source_file", "month", "poi_cbg", "category", "origin").agg(
        F.max_by("visitor_count", _entry_order()).alias("visitor_count")
    )


def od_monthly_last_value(
    patterns: DataFrame,
    months: Iterable[str] | None,
    origin_column: str = HOME,
    taxonomy: dict = DEFAULT_TAXONOMY,
) -> DataFrame:
    """Monthly flows where a repeated origin keeps the last value in a file."""
    return monthly_flows(last_value_entries(patterns, months, origin_column, taxonomy))


def shard_flows(
    patterns: DataFrame,
    origin_column: str = HOME,
    taxonomy: dict = DEFAULT_TAXONOMY,
    months: Iterable[str] | None = None,
) -> DataFrame:
    """Per-file partial flows; Canadian origins are kept as given.

    An origin seldom repeats within a file and destination, so entries are
    shuffled as they are, without a table of partial sums in every task.
    """
    tasks = map_tasks(patterns, months)
    key = ["source_file", "shard", "month", "origin_cbg", "category", "poi_cbg"]
    entries = explode_visits(usable_rows(patterns, origin_column, taxonomy, months, tasks=tasks))
    return (
        entries.select(*key[:3], origin_as_given("origin").alias("origin_cbg"), *key[4:], "visitor_count")
        .repartition(tasks, *key)
        .groupBy(*key)
        .agg(F.sum("visitor_count").alias("visitor_count"))
    )


def unaggregated_entries(patterns: DataFrame, taxonomy: dict = DEFAULT_TAXONOMY) -> DataFrame:
    """Merged map entries per file, destination and category.

    Each origin of a group gets the sum of its counts.  A group whose maps
    are all empty keeps one row with a null origin and count, as the
    notebook form of the per-file step did.
    """
    group = ["source_file", "poi_cbg", "category"]
    tasks = map_tasks(patterns)
    entries = (
        usable_rows(patterns, HOME, taxonomy, tasks=tasks)
        .select(*group, F.explode_outer("visits").alias("origin", "visitor_count"))
        .select(*group, origin_as_given("origin").alias("origin_cbg"), "visitor_count")
        .repartition(tasks, *group, "origin_cbg")
        .groupBy(*group, "origin_cbg")
        .agg(F.sum("visitor_count").alias("visitor_count"))
        .repartition(tasks, *group)
    )
    named = F.count("origin_cbg").over(Window.partitionBy(*group))
    return entries.withColumn("_named", named).where("origin_cbg is not null or _named = 0").drop("_named")


def merged_maps(patterns: DataFrame, taxonomy: dict = DEFAULT_TAXONOMY) -> DataFrame:
    """Per file, destination, category and origin as given: last and summed counts."""
    tasks = map_tasks(patterns)
    key = ["source_file", "poi_cbg", "category", "origin"]
    return (
        explode_visits(usable_rows(patterns, HOME, taxonomy, tasks=tasks))
        .select(*key, "line_no", "position", "visitor_count")
        .repartition(tasks, *key)
        .groupBy(*key)
        .agg(
            F.max_by("visitor_count", _entry_order()).alias("last_count"),
            F.sum("visitor_count").alias("sum_count"),
        )
    )


def joined_map_text(scanned: DataFrame, taxonomy: dict = DEFAULT_TAXONOMY) -> DataFrame:
    """The historical joined map text per file, raw destination and category.

    Texts are joined with commas in line order, then every brace but the
    first and last character is removed.  The text grows with its group by
    definition; the group's rows are gathered in one task only after the
    per-file grouping, never across files.
    """
    rows = (
        scanned.where(
            F.col("naics_code").isNotNull()
            & F.col("poi_cbg").isNotNull()
            & F.col(HOME).isNotNull()
        )
        .withColumn("category", category_of("naics_code", taxonomy))
        .where(F.col("category").isNotNull())
    )
    grouped = rows.groupBy("source_file", "poi_cbg", "category").agg(
        F.array_sort(F.collect_list(F.struct("line_no", F.col(HOME).alias("t")))).alias("parts"),
        F.count("*").alias("n_rows"),
    )
    joined = F.array_join(F.transform("parts", lambda p: p["t"]), ",")
    n = F.length(joined)
    inner = F.regexp_replace(F.substring(joined, 2, F.greatest(n - 2, F.lit(0))), r"[{}]", "")
    text = F.when(
        n >= 2,
        F.concat(F.substring(joined, 1, 1), inner, F.substring(joined, -1, 1)),
    ).otherwise(joined)
    return grouped.select("source_file", "poi_cbg", "category", text.alias("text"), "n_rows")


def _reason(taxonomy: dict) -> Column:
    """First reason why the home-flow job sets a row aside, or null."""
    bare = F.regexp_replace(F.col("poi_cbg"), r"\.0\z", "")
    return (
        F.when(
            F.col("naics_code").isNull() | F.col("poi_cbg").isNull() | F.col(HOME).isNull(),
            F.lit("missing_field"),
        )
        .when(category_of("naics_code", taxonomy).isNull(), F.lit("unmapped_category"))
        .when(~bare.rlike(r"\A[0-9]{11,12}\z"), F.lit("bad_destination"))
        .when(is_malformed(HOME), F.lit("malformed_map"))
    )


def quarantine_reasons(scanned: DataFrame, taxonomy: dict = DEFAULT_TAXONOMY) -> DataFrame:
    """Rows the home-flow job sets aside, with the first reason that applies."""
    return (
        scanned.select("source_file", "line_no", "month", _reason(taxonomy).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def row_accounts(scanned: DataFrame, taxonomy: dict = DEFAULT_TAXONOMY) -> DataFrame:
    """Per row: its month, whether it is set aside, and else its map's domestic and Canadian visitors."""

    def visitors(chosen):
        counts = F.filter(F.map_entries("visits"), lambda e: chosen(e["key"]))
        return F.aggregate(counts, F.lit(0).cast("bigint"), lambda total, e: total + e["value"])

    rows = scanned.select("month", _reason(taxonomy).isNotNull().alias("set_aside"), HOME)
    rows = rows.withColumn("visits", F.when(~F.col("set_aside"), read_visitor_map(HOME)))
    return rows.select(
        "month",
        "set_aside",
        visitors(lambda origin: ~is_canadian(origin)).alias("domestic"),
        visitors(is_canadian).alias("canadian"),
    )


def map_rejects(scanned: DataFrame) -> DataFrame:
    """One row per row and visitor-map column whose non-null text is malformed."""
    per_column = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(c).alias("text"))
            for c in (HOME, "visitor_daytime_cbgs")
        ]
    )
    exploded = scanned.select("source_file", "line_no", F.explode(per_column).alias("cell"))
    return exploded.select(
        "source_file", "line_no", F.col("cell.column").alias("column"), F.col("cell.text").alias("text")
    ).where(is_malformed("text"))


def map_entries(scanned: DataFrame, column: str = HOME) -> DataFrame:
    """Entries of strictly parsed maps, one row per row and key."""
    return scanned.select(
        "source_file",
        "line_no",
        F.explode(parse_visitor_map(column)).alias("origin", "visitor_count"),
    )


def unmapped_prefixes(scanned: DataFrame, taxonomy: dict = DEFAULT_TAXONOMY) -> DataFrame:
    """Industry prefixes outside the taxonomy with rows and visits lost."""
    return (
        scanned.where(F.col("naics_code").isNotNull())
        .where(category_of("naics_code", taxonomy).isNull())
        .groupBy(naics_prefix("naics_code").alias("prefix"))
        .agg(F.count("*").alias("n_rows"), F.sum("raw_visit_counts").alias("visits"))
    )
