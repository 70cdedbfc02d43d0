"""Reference SQL for the study tables, as plain DuckDB."""

from mobiflow.plans.flows_sql import CATEGORY_CASE, MONTHLY_HOME_FLOWS, monthly_sql
from mobiflow.plans.metro_sql import COUNTY_LOOKUP, intra_sql
from mobiflow.plans.supply_sql import BLOCK_GROUP_CATEGORY_COUNTS, BLOCK_GROUP_CENTROIDS

# Top origins that together send 70 % of a destination's visitors.
TRADE_AREAS = f"""WITH h AS (SELECT * FROM ({MONTHLY_HOME_FLOWS}) WHERE visitor_count > 0),
r AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS rank, SUM(visitor_count) OVER w AS running,
         SUM(visitor_count) OVER (PARTITION BY month, poi_cbg, category) AS total
  FROM h WINDOW w AS (PARTITION BY month, poi_cbg, category ORDER BY visitor_count DESC, origin_cbg)
),
k AS (SELECT month, poi_cbg, category, min(rank) AS k FROM r WHERE 10 * running >= 7 * total GROUP BY ALL)
SELECT r.month, r.poi_cbg, r.category, r.rank, r.origin_cbg, r.visitor_count AS visitors,
       r.visitor_count / r.total AS share, r.running / r.total AS running_share
FROM r JOIN k USING (month, poi_cbg, category) WHERE r.rank <= k.k"""

# Visits at places reported in two successive months, January to June 2019.
SAME_PLACE_GROWTH = f"""WITH s AS (
  SELECT DISTINCT source_file, line_no, placekey, raw_visit_counts AS v, {CATEGORY_CASE} AS category,
         regexp_replace(poi_cbg, '\\.0$', '') AS bare,
         CAST(regexp_extract(source_file, '_([0-9]{{4}}-[0-9]{{2}}-01)', 1) AS DATE) AS month
  FROM foot_patterns WHERE contains(source_file, 'Foot')
),
p AS (
  SELECT month, placekey, category, left(lpad(bare, 12, '0'), 5) AS county, SUM(v) AS v
  FROM s
  WHERE v IS NOT NULL AND category IS NOT NULL AND regexp_full_match(bare, '[0-9]{{11,12}}')
    AND month BETWEEN DATE '2019-01-01' AND DATE '2019-06-01'
  GROUP BY ALL
),
m AS (
  SELECT b.month, b.county, b.category, COUNT(*) AS places, SUM(a.v) AS previous, SUM(b.v) AS current
  FROM p b JOIN p a ON a.placekey = b.placekey AND a.category = b.category AND a.county = b.county
    AND a.month = b.month - INTERVAL 1 MONTH
  GROUP BY ALL
),
t AS (SELECT month, county, category, SUM(v) AS v FROM p GROUP BY ALL)
SELECT m.month, m.county, m.category, m.places, CAST(m.previous AS BIGINT) AS previous,
       CAST(m.current AS BIGINT) AS current,
       CASE WHEN m.previous <> 0 THEN m.current / m.previous END AS growth,
       CAST(a.v AS BIGINT) AS all_previous, CAST(b.v AS BIGINT) AS all_current
FROM m JOIN t b ON b.month = m.month AND b.county = m.county AND b.category = m.category
       JOIN t a ON a.month = m.month - INTERVAL 1 MONTH AND a.county = m.county AND a.category = m.category"""


def _km(a: str, b: str) -> str:
    """Great-circle distance of two rows that hold x and y in degrees."""
    return f"""2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians({b}.y - {a}.y) / 2), 2)
      + cos(radians({a}.y)) * cos(radians({b}.y)) * pow(sin(radians({b}.x - {a}.x) / 2), 2))))"""


# Nearest everyday service of each kind and those within 25 km.
SERVICE_ACCESS = f"""WITH c AS (SELECT * FROM ({BLOCK_GROUP_CENTROIDS}) WHERE x IS NOT NULL AND y IS NOT NULL),
k(prefix, category) AS (VALUES ('445', 'Grocery'), ('456', 'Pharmacy'), ('522', 'Bank'), ('611', 'School'),
                               ('621', 'Doctor'), ('622', 'Hospital')),
p AS (
  SELECT k.category, longitude AS x, latitude AS y FROM poi_places JOIN k ON substr(naics_code, 1, 3) = k.prefix
  WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
),
d AS (SELECT c.GEOID, p.category, {_km('c', 'p')} AS km FROM c, p),
n AS (SELECT GEOID, category, min(km) AS km, COUNT(*) FILTER (WHERE km <= 25) AS near FROM d GROUP BY ALL)
SELECT c.GEOID, k.category, CASE WHEN n.km < 0.001 THEN 0 ELSE n.km END AS nearest_km,
       coalesce(n.near, 0) AS places_25km
FROM c CROSS JOIN k LEFT JOIN n ON n.GEOID = c.GEOID AND n.category = k.category"""

# Flows within large metros, January to June 2019, with distance, places and population.
METRO_TRAVEL = f"""WITH f AS ({intra_sql(monthly_sql('visitor_home_cbgs', '2019-01-01', '2019-06-01'))}),
a AS (SELECT DISTINCT msa, pop FROM ({COUNTY_LOOKUP})),
n AS ({BLOCK_GROUP_CATEGORY_COUNTS}),
c AS ({BLOCK_GROUP_CENTROIDS})
SELECT f.month, f.origin_cbg, f.category, f.poi_cbg, f.visitor_count, f.msa, a.pop AS msa_pop,
       coalesce(n.n, 0) AS places,
       CASE WHEN o.x IS NULL OR d.x IS NULL THEN NULL WHEN o.GEOID = d.GEOID THEN 0 ELSE {_km('o', 'd')} END AS km
FROM f JOIN a USING (msa)
LEFT JOIN n ON n.GEOID = f.poi_cbg AND n.category = f.category
LEFT JOIN c o ON o.GEOID = f.origin_cbg
LEFT JOIN c d ON d.GEOID = f.poi_cbg"""

# Distance travelled per home block group and category, against the nearest supply.
TRAVEL_BEYOND_NEAREST = f"""WITH flows AS ({MONTHLY_HOME_FLOWS}), points AS ({BLOCK_GROUP_CENTROIDS}), stocked AS (
  SELECT DISTINCT c.category, p.x, p.y FROM ({BLOCK_GROUP_CATEGORY_COUNTS}) c JOIN points p USING (GEOID)
), travelled AS (
  SELECT f.*, h.x, h.y, CASE WHEN f.origin_cbg = f.poi_cbg OR {_km('h', 'e')} < 0.001
    THEN 0 ELSE {_km('h', 'e')} END AS km
  FROM flows f JOIN points h ON h.GEOID = f.origin_cbg JOIN points e ON e.GEOID = f.poi_cbg WHERE f.visitor_count > 0
), nearest AS (
  SELECT o.origin_cbg, o.category, min({_km('o', 's')}) AS km
  FROM (SELECT DISTINCT origin_cbg, category, x, y FROM travelled) o LEFT JOIN stocked s USING (category) GROUP BY ALL
), near AS (SELECT origin_cbg, category, CASE WHEN km < 0.001 THEN 0 ELSE km END AS nearest_km FROM nearest)
SELECT month, origin_cbg, category, sum(visitor_count)::BIGINT AS visitors,
  sum(visitor_count * t.km) / sum(visitor_count) AS mean_km, nearest_km,
  CASE WHEN nearest_km IS NOT NULL THEN sum(CASE WHEN t.km > nearest_km + 0.001 THEN visitor_count ELSE 0 END) / sum(visitor_count) END AS share_beyond
FROM travelled t JOIN near USING (origin_cbg, category) GROUP BY month, origin_cbg, category, nearest_km"""

# All flows of a release by kind of service, January to May 2019.
SERVICE_CASE = """CASE substr(naics_code, 1, 3) WHEN '445' THEN 'Grocery' WHEN '456' THEN 'Pharmacy' WHEN '522' THEN 'Bank'
      WHEN '611' THEN 'School' WHEN '621' THEN 'Doctor' WHEN '622' THEN 'Hospital' END"""
SERVICE_FLOWS = [monthly_sql(f"visitor_{origin}_cbgs", "2019-01-01", "2019-05-01", SERVICE_CASE) for origin in ("home", "daytime")]
RELEASED_FLOWS = f"""SELECT 'home' AS product, *, NULL AS msa FROM ({SERVICE_FLOWS[0]})
UNION ALL BY NAME SELECT 'daytime' AS product, *, NULL AS msa FROM ({SERVICE_FLOWS[1]})
UNION ALL BY NAME SELECT 'home_metro' AS product, * FROM ({intra_sql(SERVICE_FLOWS[0])})
UNION ALL BY NAME SELECT 'daytime_metro' AS product, * FROM ({intra_sql(SERVICE_FLOWS[1])})"""
