"""Analytic views over monthly flows.

Designs avoid self-joins of the flow table: comparisons of two directions or
two months are a union of tagged rows followed by one aggregation, and
rankings use a filtered ``row_number`` that Spark turns into a partial
per-partition group limit before the shuffle, so a hot group never ships
more than ``k`` rows from any task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.functions.geometry import great_circle_km
from mobiflow.functions.taxonomy import CATEGORIES
from mobiflow.operators.joins import sized_broadcast


def destination_inflow(flows: DataFrame) -> DataFrame:
    """Visitors and distinct origins per month, destination and category.

    Flow rows are unique per origin within a destination and category, so
    counting rows counts distinct origins without a distinct aggregation.
    """
    return flows.groupBy("month", "poi_cbg", "category").agg(
        F.sum("visitor_count").alias("visitors"), F.count("*").alias("origins")
    )


def origin_outflow(flows: DataFrame) -> DataFrame:
    """Visits per month and origin, in total and per category."""
    per_category = [
        F.coalesce(F.sum(F.when(F.col("category") == c, F.col("visitor_count"))), F.lit(0)).alias(c.lower())
        for c in CATEGORIES
    ]
    return flows.groupBy("month", "origin_cbg").agg(
        F.sum("visitor_count").alias("total"),
        *per_category,
        F.count_distinct("poi_cbg").alias("destinations"),
    )


def top_k(df: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    """Rows of rank 1..k per group, ``rank`` unique within the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_destinations_per_origin(flows: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` destinations each origin's residents visit most, per month."""
    pair = flows.groupBy("month", "origin_cbg", "poi_cbg").agg(F.sum("visitor_count").alias("visitors"))
    ranked = top_k(pair, ["month", "origin_cbg"], [F.col("visitors").desc(), F.col("poi_cbg").asc()], k)
    return ranked.select("month", "origin_cbg", "rank", "poi_cbg", "visitors")


def top_destinations(inflow: DataFrame, k: int = 20) -> DataFrame:
    """Busiest destinations per month and category with their share."""
    totals = inflow.groupBy("month", "category").agg(F.sum("visitors").alias("_total"))
    ranked = top_k(inflow, ["month", "category"], [F.col("visitors").desc(), F.col("poi_cbg").asc()], k)
    out = ranked.join(F.broadcast(totals), ["month", "category"])
    return out.select(
        "month",
        "category",
        "rank",
        "poi_cbg",
        "visitors",
        F.try_divide(F.col("visitors").cast("double"), F.col("_total")).alias("share"),
    )


def month_over_month(flows: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Change of each flow against the previous month, appearing or vanishing.

    Each flow row is emitted twice: as ``current`` of its month and as
    ``previous`` of the next month; one aggregation lines them up.
    """
    key = ["origin_cbg", "category", "poi_cbg"]
    current = flows.select("month", *key, F.col("visitor_count").alias("current"), F.lit(0).cast("bigint").alias("previous"))
    shifted = flows.select(
        F.add_months("month", 1).alias("month"),
        *key,
        F.lit(0).cast("bigint").alias("current"),
        F.col("visitor_count").alias("previous"),
    )
    lo, hi = F.lit(f"{first_month}-01").cast("date"), F.lit(f"{last_month}-01").cast("date")
    both = current.unionByName(shifted).where(F.col("month").between(lo, hi))
    out = both.groupBy("month", *key).agg(F.sum("previous").alias("previous"), F.sum("current").alias("current"))
    return out.withColumn("change", F.col("current") - F.col("previous"))


def reciprocal_pairs(flows: DataFrame) -> DataFrame:
    """Block group pairs exchanging visitors in both directions, per month."""
    o, d = F.col("origin_cbg"), F.col("poi_cbg")
    a, b = F.least(o, d), F.greatest(o, d)
    rows = flows.where(o != d).select(
        "month",
        a.alias("a"),
        b.alias("b"),
        F.when(o == a, F.col("visitor_count")).alias("ab"),
        F.when(o == b, F.col("visitor_count")).alias("ba"),
    )
    out = rows.groupBy("month", "a", "b").agg(F.sum("ab").alias("a_to_b"), F.sum("ba").alias("b_to_a"))
    return out.where(F.col("a_to_b").isNotNull() & F.col("b_to_a").isNotNull())


def flow_balance(flows: DataFrame) -> DataFrame:
    """Inbound, outbound and within-block-group visits per month and block group."""
    inbound = flows.select(
        "month",
        F.col("poi_cbg").alias("cbg"),
        F.col("visitor_count").alias("inbound"),
        F.lit(0).cast("bigint").alias("outbound"),
        F.when(F.col("origin_cbg") == F.col("poi_cbg"), F.col("visitor_count")).otherwise(0).cast("bigint").alias("self"),
    )
    outbound = flows.select(
        "month",
        F.col("origin_cbg").alias("cbg"),
        F.lit(0).cast("bigint").alias("inbound"),
        F.col("visitor_count").alias("outbound"),
        F.lit(0).cast("bigint").alias("self"),
    )
    out = inbound.unionByName(outbound).groupBy("month", "cbg").agg(
        F.sum("inbound").alias("inbound"), F.sum("outbound").alias("outbound"), F.sum("self").alias("self")
    )
    return out.withColumn("net", F.col("inbound") - F.col("outbound"))


def with_centroids(flows: DataFrame, centroids: DataFrame, ends: tuple[str, ...]) -> DataFrame:
    """Attach centroid x and y for the named ends (``origin``, ``poi``).

    The centroid table has one row per block group, a size fixed by census
    geography; it is broadcast after a row-count check.
    """
    small = sized_broadcast(centroids.select("GEOID", "x", "y"))
    out = flows
    for end in ends:
        col = "origin_cbg" if end == "origin" else "poi_cbg"
        side = small.select(
            F.col("GEOID").alias(col), F.col("x").alias(f"{end}_x"), F.col("y").alias(f"{end}_y")
        )
        out = out.join(side, col, "inner")
    return out


def distance_by_category(flows: DataFrame, centroids: DataFrame) -> DataFrame:
    """Visitor-weighted mean great-circle distance per month and category."""
    located = with_centroids(flows, centroids, ("origin", "poi"))
    km = great_circle_km(F.col("origin_x"), F.col("origin_y"), F.col("poi_x"), F.col("poi_y"))
    v = F.col("visitor_count")
    out = located.groupBy("month", "category").agg(
        F.sum(v).alias("visitors"),
        F.sum(v * km).alias("_vkm"),
        F.sum(F.when(F.col("origin_cbg") == F.col("poi_cbg"), v).otherwise(0)).alias("_local"),
    )
    return out.select(
        "month",
        "category",
        "visitors",
        F.try_divide(F.col("_vkm"), F.col("visitors")).alias("mean_km"),
        F.try_divide(F.col("_local").cast("double"), F.col("visitors")).alias("share_local"),
    )


def radius_of_gyration(flows: DataFrame, centroids: DataFrame, around: str = "origin") -> DataFrame:
    """Spread of flows around their visitor-weighted centre, in degrees.

    ``around='origin'``: per month and origin, the spread of its residents'
    destinations (the radius of gyration).  ``around='destination'``: per
    month and destination, the spread of its visitors' home origins (the
    catchment radius).  Two aggregations: the weighted centre per group (map
    side combined), then squared distances about it.  The centre table is
    joined back on the group key; adaptive execution broadcasts it once its
    materialised size is known to be small, and otherwise splits a hot group
    with the skew-join rule, so no group gathers its flows in one task.  A group
    without visitors has no centre and a null spread.
    """
    key, far = ("origin_cbg", "poi") if around == "origin" else ("poi_cbg", "origin")
    located = with_centroids(flows, centroids, (far,))
    x, y = F.col(f"{far}_x"), F.col(f"{far}_y")
    w = F.col("visitor_count").cast("double")
    centres = located.groupBy("month", key).agg(
        F.sum("visitor_count").alias("visitors"),
        F.try_divide(F.sum(w * x), F.sum(w)).alias("_cx"),
        F.try_divide(F.sum(w * y), F.sum(w)).alias("_cy"),
    )
    spread = located.join(centres, ["month", key])
    sq = w * (F.pow(x - F.col("_cx"), 2) + F.pow(y - F.col("_cy"), 2))
    out = spread.groupBy("month", key).agg(F.first("visitors").alias("visitors"), F.sum(sq).alias("_sq"))
    return out.select("month", key, "visitors", F.sqrt(F.try_divide("_sq", "visitors")).alias("radius_deg"))


def compare_sources(home: DataFrame, daytime: DataFrame) -> DataFrame:
    """Home against daytime visitors and origins per destination and category."""
    key = ["poi_cbg", "category"]
    h = home.select(*key, "visitor_count", F.lit(True).alias("is_home"))
    d = daytime.select(*key, "visitor_count", F.lit(False).alias("is_home"))
    both = h.unionByName(d)
    is_home, v = F.col("is_home"), F.col("visitor_count")
    return both.groupBy(*key).agg(
        F.coalesce(F.sum(F.when(is_home, v)), F.lit(0)).cast("bigint").alias("home_visitors"),
        F.coalesce(F.sum(F.when(~is_home, v)), F.lit(0)).cast("bigint").alias("daytime_visitors"),
        F.count_if(is_home).alias("home_origins"),
        F.count_if(~is_home).alias("daytime_origins"),
    )


def visits_per_place(inflow: DataFrame, category_counts: DataFrame) -> DataFrame:
    """Demand per counted place for each destination, month and category."""
    supply = category_counts.select(F.col("GEOID").alias("poi_cbg"), "category", F.col("n").alias("places"))
    out = inflow.join(supply, ["poi_cbg", "category"], "left").withColumn(
        "places", F.coalesce(F.col("places"), F.lit(0)).cast("bigint")
    )
    return out.select(
        "month",
        "poi_cbg",
        "category",
        "visitors",
        "places",
        F.when(F.col("places") > 0, F.col("visitors") / F.col("places")).alias("visitors_per_place"),
    )


def trade_areas(flows: DataFrame, percent: int = 70) -> DataFrame:
    """Per month, destination and category: the top origins that reach ``percent`` of its visitors.

    Origins rank by visitors, ties by code.  An origin belongs to the trade area
    while those before it are short of the share, compared in whole numbers.  A
    destination has at most as many origins as there are block groups, and its
    window spills to disk.
    """
    group = Window.partitionBy("month", "poi_cbg", "category")
    ranking = group.orderBy(F.col("visitor_count").desc(), "origin_cbg")
    so_far = ranking.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = flows.where(F.col("visitor_count") > 0).select(
        "month",
        "poi_cbg",
        "category",
        F.row_number().over(ranking).alias("rank"),
        "origin_cbg",
        F.col("visitor_count").alias("visitors"),
        F.sum("visitor_count").over(so_far).alias("_running"),
        F.sum("visitor_count").over(group).alias("_total"),
    )
    before = F.col("_running") - F.col("visitors")
    return ranked.where(before * 100 < F.col("_total") * percent).select(
        "month",
        "poi_cbg",
        "category",
        "rank",
        "origin_cbg",
        "visitors",
        (F.col("visitors") / F.col("_total")).alias("share"),
        (F.col("_running") / F.col("_total")).alias("running_share"),
    )


def same_place_growth(visits: DataFrame, months: Iterable[str]) -> DataFrame:
    """Visits at places present in a month and the one before, per county and category.

    ``visits`` has ``month, placekey, category, county, visits``.  Each row counts
    as current in its month and as previous in the next, so one aggregation lines
    up the two months of a place.
    """
    later = [F.lit(f"{m}-01").cast("date") for m in sorted(months)[1:]]
    place = ["placekey", "category", "county"]
    current = visits.select("month", *place, F.col("visits").alias("current"), F.lit(None).cast("bigint").alias("previous"))
    shifted = visits.select(
        F.add_months("month", 1).alias("month"), *place, F.lit(None).cast("bigint").alias("current"), F.col("visits").alias("previous")
    )
    places = (
        current.union(shifted)
        .where(F.col("month").isin(*later))
        .groupBy("month", *place)
        .agg(F.sum("previous").alias("before"), F.sum("current").alias("now"))
    )
    matched = F.col("before").isNotNull() & F.col("now").isNotNull()
    out = places.groupBy("month", "county", "category").agg(
        F.count_if(matched).alias("places"),
        F.sum(F.when(matched, F.col("before"))).alias("previous"),
        F.sum(F.when(matched, F.col("now"))).alias("current"),
        F.coalesce(F.sum("before"), F.lit(0)).alias("all_previous"),
        F.coalesce(F.sum("now"), F.lit(0)).alias("all_current"),
    )
    return out.where("places > 0").select(
        "month",
        "county",
        "category",
        "places",
        "previous",
        "current",
        F.try_divide("current", "previous").alias("growth"),
        "all_previous",
        "all_current",
    )


# Lower edges, in kilometres, of the distance bands of the decay curve.
DISTANCE_BANDS_KM = (0.0, 1.0, 2.0, 5.0, 10.0, 25.0, 50.0, 100.0)


def _band_label(lo: float, hi: float | None) -> str:
    def fmt(v: float) -> str:
        return str(int(v)) if float(v).is_integer() else str(v)

    return f"{fmt(lo)}+" if hi is None else f"{fmt(lo)}-{fmt(hi)}"


def distance_bands(flows: DataFrame, centroids: DataFrame, bands=DISTANCE_BANDS_KM) -> DataFrame:
    """Visitors per month, category and distance band (the distance-decay curve).

    A band holds flows with ``lower <= km < upper``; ``share`` is the band's
    part of the month and category's located visitors.
    """
    located = with_centroids(flows, centroids, ("origin", "poi"))
    km = great_circle_km(F.col("origin_x"), F.col("origin_y"), F.col("poi_x"), F.col("poi_y"))
    edges = list(bands)
    label, lower = F.lit(_band_label(edges[-1], None)), F.lit(edges[-1])
    for lo, hi in reversed(list(zip(edges[:-1], edges[1:]))):
        label = F.when(km < hi, F.lit(_band_label(lo, hi))).otherwise(label)
        lower = F.when(km < hi, F.lit(lo)).otherwise(lower)
    per = located.groupBy("month", "category", label.alias("band"), lower.alias("lower_km")).agg(
        F.sum("visitor_count").alias("visitors"), F.count("*").alias("flows")
    )
    total = F.sum("visitors").over(Window.partitionBy("month", "category"))
    return per.withColumn("share", F.try_divide(F.col("visitors"), total))
