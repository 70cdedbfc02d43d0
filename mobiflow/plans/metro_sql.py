"""Reference SQL for the metro jobs, as plain DuckDB over the landed tables."""

from mobiflow.plans.flows_sql import MONTHLY_DAYTIME_FLOWS, MONTHLY_HOME_FLOWS

# Population of each area in 2020, state parts added.
AREA_POPULATION = """SELECT msa, CAST(SUM(pop) AS BIGINT) AS pop
FROM metro_population WHERE vintage = 2020 GROUP BY msa"""

_ELIGIBLE_ROWS = """SELECT cbsacode,
       lpad(CAST(fipsstatecode AS VARCHAR), 2, '0') || lpad(CAST(fipscountycode AS VARCHAR), 3, '0') AS countyfips,
       sheet_row
FROM cbsa_crosswalk
WHERE metropolitanmicropolitanstatis = 'Metropolitan Statistical Area'
  AND fipsstatecode IS NOT NULL AND fipsstatecode NOT IN (2, 15, 72)"""

# Distinct eligible metro counties.
ELIGIBLE_COUNTIES = f"SELECT DISTINCT cbsacode, countyfips FROM ({_ELIGIBLE_ROWS})"


def top_sql(n: int = 100) -> str:
    """Top ``n`` candidate areas by population, ties by code."""
    return f"""WITH p AS ({AREA_POPULATION}),
c AS (
  SELECT * FROM p
  WHERE msa IN (SELECT cbsacode FROM ({ELIGIBLE_COUNTIES}))
    AND msa IN (SELECT geoid FROM metro_shapes)
),
r AS (SELECT msa, pop, CAST(row_number() OVER (ORDER BY pop DESC, msa ASC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= {n}"""


# The 100 most populous candidate areas.
TOP_AREAS = top_sql(100)

# Areas lacking eligible counties or a boundary.
UNMATCHED_AREAS = f"""WITH p AS ({AREA_POPULATION}),
f AS (
  SELECT msa, pop,
         msa IN (SELECT cbsacode FROM ({ELIGIBLE_COUNTIES})) AS in_crosswalk,
         msa IN (SELECT geoid FROM metro_shapes) AS has_boundary
  FROM p
)
SELECT * FROM f WHERE NOT (in_crosswalk AND has_boundary)"""

# County to area lookup for the top 100 areas.
COUNTY_LOOKUP = f"""WITH t AS ({TOP_AREAS}),
e AS ({_ELIGIBLE_ROWS}),
j AS (SELECT e.countyfips, t.msa, t.pop, e.sheet_row FROM e JOIN t ON e.cbsacode = t.msa)
SELECT countyfips, arg_max(msa, sheet_row) AS msa, arg_max(pop, sheet_row) AS pop
FROM j GROUP BY countyfips"""

# Counties listed under several areas.
COUNTY_CONFLICTS = """WITH c AS (
  SELECT cbsacode, sheet_row,
         lpad(CAST(fipsstatecode AS VARCHAR), 2, '0') || lpad(CAST(fipscountycode AS VARCHAR), 3, '0') AS countyfips
  FROM cbsa_crosswalk WHERE fipsstatecode IS NOT NULL
)
SELECT countyfips, COUNT(DISTINCT cbsacode) AS n_areas, arg_max(cbsacode, sheet_row) AS kept_cbsacode
FROM c GROUP BY countyfips HAVING COUNT(DISTINCT cbsacode) >= 2"""

# Population change between vintages.
POPULATION_CHANGE = """SELECT msa,
       max(geo_name) FILTER (WHERE vintage = 2020) AS name,
       CAST(SUM(pop) FILTER (WHERE vintage = 2020) AS BIGINT) AS pop_2020,
       CAST(SUM(pop) FILTER (WHERE vintage = 2023) AS BIGINT) AS pop_2023,
       CAST(SUM(pop) FILTER (WHERE vintage = 2023) - SUM(pop) FILTER (WHERE vintage = 2020) AS BIGINT) AS change
FROM metro_population GROUP BY msa"""


def intra_sql(flows_sql: str) -> str:
    """Flows whose two ends map to the same top area."""
    return f"""WITH f AS ({flows_sql}),
l AS ({COUNTY_LOOKUP})
SELECT f.month, f.origin_cbg, f.category, f.poi_cbg, f.visitor_count, d.msa, f.id
FROM f JOIN l d ON left(f.poi_cbg, 5) = d.countyfips
       JOIN l o ON left(f.origin_cbg, 5) = o.countyfips
WHERE d.msa = o.msa"""


# Home flows within one top area.
INTRA_MSA_HOME_FLOWS = intra_sql(MONTHLY_HOME_FLOWS)

# Daytime flows within one top area.
INTRA_MSA_DAYTIME_FLOWS = intra_sql(MONTHLY_DAYTIME_FLOWS)

# Areas, rows and visitors per month of intra-area flows.
INTRA_MSA_COVERAGE = f"""SELECT month, COUNT(DISTINCT msa) AS n_msa, COUNT(*) AS n_rows,
       CAST(SUM(visitor_count) AS BIGINT) AS visitors
FROM ({INTRA_MSA_HOME_FLOWS}) GROUP BY month"""

# Category shares within each area and month.
INTRA_MSA_CATEGORY_MIX = f"""WITH g AS (
  SELECT month, msa, category, CAST(SUM(visitor_count) AS BIGINT) AS visitors
  FROM ({INTRA_MSA_HOME_FLOWS}) GROUP BY ALL
)
SELECT month, msa, category, visitors,
       visitors / SUM(visitors) OVER (PARTITION BY month, msa) AS share
FROM g"""

# Share of residents' visits staying in their top area.
INTRA_MSA_SHARE = f"""WITH f AS ({MONTHLY_HOME_FLOWS}),
l AS ({COUNTY_LOOKUP}),
t AS (
  SELECT f.month, o.msa, f.visitor_count, d.msa AS dest_msa
  FROM f JOIN l o ON left(f.origin_cbg, 5) = o.countyfips
         LEFT JOIN l d ON left(f.poi_cbg, 5) = d.countyfips
)
SELECT month, msa, CAST(SUM(visitor_count) AS BIGINT) AS outbound,
       CAST(SUM(CASE WHEN dest_msa = msa THEN visitor_count ELSE 0 END) AS BIGINT) AS inside,
       SUM(CASE WHEN dest_msa = msa THEN visitor_count ELSE 0 END) / SUM(visitor_count) AS share
FROM t GROUP BY month, msa"""

# Home flows rolled up to area pairs over every eligible metro.
AREA_FLOW_MATRIX = f"""WITH f AS ({MONTHLY_HOME_FLOWS}),
l AS (SELECT countyfips, arg_max(cbsacode, sheet_row) AS msa FROM ({_ELIGIBLE_ROWS}) GROUP BY countyfips)
SELECT f.month, o.msa AS origin_msa, d.msa AS dest_msa, f.category,
       CAST(SUM(f.visitor_count) AS BIGINT) AS visitor_count, COUNT(*) AS n_flows
FROM f JOIN l o ON left(f.origin_cbg, 5) = o.countyfips
       JOIN l d ON left(f.poi_cbg, 5) = d.countyfips
GROUP BY ALL"""

# Home flows rolled up to county pairs.
COUNTY_FLOW_MATRIX = f"""SELECT month, left(origin_cbg, 5) AS origin_county, left(poi_cbg, 5) AS dest_county,
       category, CAST(SUM(visitor_count) AS BIGINT) AS visitor_count
FROM ({MONTHLY_HOME_FLOWS}) GROUP BY ALL"""
