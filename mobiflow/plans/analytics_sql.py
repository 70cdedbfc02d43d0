"""Reference SQL for the analytic jobs, as plain DuckDB."""

from mobiflow.plans.flows_sql import MONTHLY_DAYTIME_FLOWS, MONTHLY_HOME_FLOWS, QUARANTINED_ROWS, usable_cte
from mobiflow.plans.supply_sql import BLOCK_GROUP_CATEGORY_COUNTS, BLOCK_GROUP_CENTROIDS

_H = f"h AS ({MONTHLY_HOME_FLOWS})"

# Visitors and distinct origins per month, destination and category.
DESTINATION_INFLOW = f"""WITH {_H}
SELECT month, poi_cbg, category, CAST(SUM(visitor_count) AS BIGINT) AS visitors,
       COUNT(DISTINCT origin_cbg) AS origins
FROM h GROUP BY ALL"""

# Visits per month and origin, total and per category.
ORIGIN_OUTFLOW = f"""WITH {_H}
SELECT month, origin_cbg, CAST(SUM(visitor_count) AS BIGINT) AS total,
  CAST(coalesce(SUM(visitor_count) FILTER (WHERE category = 'Dining'), 0) AS BIGINT) AS dining,
  CAST(coalesce(SUM(visitor_count) FILTER (WHERE category = 'Education'), 0) AS BIGINT) AS education,
  CAST(coalesce(SUM(visitor_count) FILTER (WHERE category = 'Health'), 0) AS BIGINT) AS health,
  CAST(coalesce(SUM(visitor_count) FILTER (WHERE category = 'Maintenance'), 0) AS BIGINT) AS maintenance,
  CAST(coalesce(SUM(visitor_count) FILTER (WHERE category = 'Recreation'), 0) AS BIGINT) AS recreation,
  COUNT(DISTINCT poi_cbg) AS destinations
FROM h GROUP BY ALL"""

# Top three destinations per origin and month.
TOP_DESTINATIONS_PER_ORIGIN = f"""WITH {_H},
p AS (SELECT month, origin_cbg, poi_cbg, CAST(SUM(visitor_count) AS BIGINT) AS visitors FROM h GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month, origin_cbg ORDER BY visitors DESC, poi_cbg) AS INTEGER) AS rank FROM p)
SELECT month, origin_cbg, rank, poi_cbg, visitors FROM r WHERE rank <= 3"""

# Twenty busiest destinations per month and category.
TOP_DESTINATIONS = f"""WITH i AS ({DESTINATION_INFLOW}),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month, category ORDER BY visitors DESC, poi_cbg) AS INTEGER) AS rank,
         visitors / SUM(visitors) OVER (PARTITION BY month, category) AS share
  FROM i
)
SELECT month, category, rank, poi_cbg, visitors, share FROM r WHERE rank <= 20"""

# Flow changes against the previous month.
MONTH_OVER_MONTH = f"""WITH {_H},
m AS (SELECT DISTINCT d::DATE AS month FROM range(DATE '2019-02-01', DATE '2019-06-01', INTERVAL 1 MONTH) t(d)),
keys AS (
  SELECT DISTINCT m.month, h.origin_cbg, h.category, h.poi_cbg FROM m JOIN h
    ON h.month = m.month OR h.month = m.month - INTERVAL 1 MONTH
)
SELECT k.month, k.origin_cbg, k.category, k.poi_cbg,
       CAST(coalesce(p.visitor_count, 0) AS BIGINT) AS previous,
       CAST(coalesce(c.visitor_count, 0) AS BIGINT) AS current,
       CAST(coalesce(c.visitor_count, 0) - coalesce(p.visitor_count, 0) AS BIGINT) AS change
FROM keys k
LEFT JOIN h c ON c.month = k.month AND c.origin_cbg = k.origin_cbg AND c.category = k.category AND c.poi_cbg = k.poi_cbg
LEFT JOIN h p ON p.month = k.month - INTERVAL 1 MONTH AND p.origin_cbg = k.origin_cbg
             AND p.category = k.category AND p.poi_cbg = k.poi_cbg"""

# Pairs visiting each other.
RECIPROCAL_FLOWS = f"""WITH {_H},
p AS (SELECT month, origin_cbg AS o, poi_cbg AS d, SUM(visitor_count) AS v FROM h GROUP BY ALL)
SELECT x.month, x.o AS a, x.d AS b, CAST(x.v AS BIGINT) AS a_to_b, CAST(y.v AS BIGINT) AS b_to_a
FROM p x JOIN p y ON x.month = y.month AND x.o = y.d AND x.d = y.o
WHERE x.o < x.d"""

# Inbound against outbound visits per block group.
FLOW_BALANCE = f"""WITH {_H},
c AS (SELECT month, poi_cbg AS cbg FROM h UNION SELECT month, origin_cbg FROM h),
i AS (SELECT month, poi_cbg AS cbg, SUM(visitor_count) AS v,
             SUM(visitor_count) FILTER (WHERE origin_cbg = poi_cbg) AS s FROM h GROUP BY ALL),
o AS (SELECT month, origin_cbg AS cbg, SUM(visitor_count) AS v FROM h GROUP BY ALL)
SELECT c.month, c.cbg, CAST(coalesce(i.v, 0) AS BIGINT) AS inbound, CAST(coalesce(o.v, 0) AS BIGINT) AS outbound,
       CAST(coalesce(i.s, 0) AS BIGINT) AS self, CAST(coalesce(i.v, 0) - coalesce(o.v, 0) AS BIGINT) AS net
FROM c LEFT JOIN i USING (month, cbg) LEFT JOIN o USING (month, cbg)"""

# Weighted travel distance per category and month.
DISTANCE_BY_CATEGORY = f"""WITH {_H}, c AS ({BLOCK_GROUP_CENTROIDS}),
j AS (
  SELECT h.month, h.category, h.visitor_count AS v, h.origin_cbg = h.poi_cbg AS local,
         2 * 6371.0088 * asin(least(1.0, sqrt(
           pow(sin(radians(d.y - o.y) / 2), 2)
           + cos(radians(o.y)) * cos(radians(d.y)) * pow(sin(radians(d.x - o.x) / 2), 2)))) AS km
  FROM h JOIN c o ON h.origin_cbg = o.GEOID JOIN c d ON h.poi_cbg = d.GEOID
)
SELECT month, category, CAST(SUM(v) AS BIGINT) AS visitors, SUM(v * km) / SUM(v) AS mean_km,
       coalesce(SUM(v) FILTER (WHERE local), 0) / SUM(v) AS share_local
FROM j GROUP BY ALL"""

# Radius of gyration per origin and month.
RADIUS_OF_GYRATION = f"""WITH {_H}, c AS ({BLOCK_GROUP_CENTROIDS}),
p AS (
  SELECT h.month, h.origin_cbg, h.poi_cbg, SUM(h.visitor_count) AS w, any_value(c.x) AS x, any_value(c.y) AS y
  FROM h JOIN c ON h.poi_cbg = c.GEOID GROUP BY ALL
),
ctr AS (SELECT month, origin_cbg, SUM(w) AS tw, SUM(w * x) / SUM(w) AS cx, SUM(w * y) / SUM(w) AS cy
        FROM p GROUP BY ALL)
SELECT p.month, p.origin_cbg, CAST(any_value(ctr.tw) AS BIGINT) AS visitors,
       sqrt(SUM(p.w * (pow(p.x - ctr.cx, 2) + pow(p.y - ctr.cy, 2))) / any_value(ctr.tw)) AS radius_deg
FROM p JOIN ctr USING (month, origin_cbg) GROUP BY ALL"""

# Home against daytime visitors and origins, January 2019.
HOME_DAYTIME_COMPARE = f"""WITH h AS (SELECT * FROM ({MONTHLY_HOME_FLOWS}) WHERE month = DATE '2019-01-01'),
d AS ({MONTHLY_DAYTIME_FLOWS}),
k AS (SELECT poi_cbg, category FROM h UNION SELECT poi_cbg, category FROM d),
hs AS (SELECT poi_cbg, category, SUM(visitor_count) AS v, COUNT(DISTINCT origin_cbg) AS n FROM h GROUP BY ALL),
ds AS (SELECT poi_cbg, category, SUM(visitor_count) AS v, COUNT(DISTINCT origin_cbg) AS n FROM d GROUP BY ALL)
SELECT k.poi_cbg, k.category,
       CAST(coalesce(hs.v, 0) AS BIGINT) AS home_visitors, CAST(coalesce(ds.v, 0) AS BIGINT) AS daytime_visitors,
       CAST(coalesce(hs.n, 0) AS BIGINT) AS home_origins, CAST(coalesce(ds.n, 0) AS BIGINT) AS daytime_origins
FROM k LEFT JOIN hs USING (poi_cbg, category) LEFT JOIN ds USING (poi_cbg, category)"""

# Visitors per counted place.
VISITS_PER_PLACE = f"""WITH i AS ({DESTINATION_INFLOW}), c AS ({BLOCK_GROUP_CATEGORY_COUNTS})
SELECT i.month, i.poi_cbg, i.category, i.visitors, CAST(coalesce(c.n, 0) AS BIGINT) AS places,
       CASE WHEN coalesce(c.n, 0) > 0 THEN i.visitors / c.n END AS visitors_per_place
FROM i LEFT JOIN c ON c.GEOID = i.poi_cbg AND c.category = i.category"""

# Monthly reconciliation of accepted counts against flow totals.
FLOW_RECONCILIATION = f"""WITH {usable_cte('visitor_home_cbgs')},
q AS ({QUARANTINED_ROWS}),
ms AS (SELECT month, COUNT(*) AS rows FROM scan
       WHERE month BETWEEN DATE '2019-01-01' AND DATE '2019-05-01' GROUP BY month),
qs AS (SELECT s.month, COUNT(*) AS n FROM q JOIN scan s USING (source_file, line_no) GROUP BY s.month),
es AS (SELECT month,
         SUM(visitor_count) FILTER (WHERE NOT contains(origin, 'CA')) AS us,
         SUM(visitor_count) FILTER (WHERE contains(origin, 'CA')) AS ca
       FROM entries GROUP BY month),
fs AS (SELECT month, SUM(visitor_count) AS v FROM ({MONTHLY_HOME_FLOWS}) GROUP BY month)
SELECT ms.month, ms.rows, CAST(coalesce(qs.n, 0) AS BIGINT) AS quarantined,
       CAST(coalesce(es.us, 0) AS BIGINT) AS entries_total, CAST(coalesce(es.ca, 0) AS BIGINT) AS canadian_total,
       CAST(coalesce(fs.v, 0) AS BIGINT) AS flows_total
FROM ms LEFT JOIN qs USING (month) LEFT JOIN es USING (month) LEFT JOIN fs USING (month)"""

# Visitors by distance band, category and month.
DISTANCE_BANDS = f"""WITH {_H}, c AS ({BLOCK_GROUP_CENTROIDS}),
j AS (
  SELECT h.month, h.category, h.visitor_count AS v,
         2 * 6371.0088 * asin(least(1.0, sqrt(
           pow(sin(radians(d.y - o.y) / 2), 2)
           + cos(radians(o.y)) * cos(radians(d.y)) * pow(sin(radians(d.x - o.x) / 2), 2)))) AS km
  FROM h JOIN c o ON h.origin_cbg = o.GEOID JOIN c d ON h.poi_cbg = d.GEOID
),
b AS (
  SELECT *, CASE WHEN km < 1 THEN '0-1' WHEN km < 2 THEN '1-2' WHEN km < 5 THEN '2-5'
                 WHEN km < 10 THEN '5-10' WHEN km < 25 THEN '10-25' WHEN km < 50 THEN '25-50'
                 WHEN km < 100 THEN '50-100' ELSE '100+' END AS band,
            CASE WHEN km < 1 THEN 0.0 WHEN km < 2 THEN 1.0 WHEN km < 5 THEN 2.0
                 WHEN km < 10 THEN 5.0 WHEN km < 25 THEN 10.0 WHEN km < 50 THEN 25.0
                 WHEN km < 100 THEN 50.0 ELSE 100.0 END AS lower_km
  FROM j
),
g AS (SELECT month, category, band, lower_km, CAST(SUM(v) AS BIGINT) AS visitors, COUNT(*) AS flows
      FROM b GROUP BY ALL)
SELECT *, visitors / SUM(visitors) OVER (PARTITION BY month, category) AS share FROM g"""

# Spread of each destination's visitors' home origins per month.
CATCHMENT_RADIUS = f"""WITH {_H}, c AS ({BLOCK_GROUP_CENTROIDS}),
p AS (
  SELECT h.month, h.poi_cbg, h.origin_cbg, SUM(h.visitor_count) AS w, any_value(c.x) AS x, any_value(c.y) AS y
  FROM h JOIN c ON h.origin_cbg = c.GEOID GROUP BY ALL
),
ctr AS (SELECT month, poi_cbg, SUM(w) AS tw, SUM(w * x) / SUM(w) AS cx, SUM(w * y) / SUM(w) AS cy
        FROM p GROUP BY ALL)
SELECT p.month, p.poi_cbg, CAST(any_value(ctr.tw) AS BIGINT) AS visitors,
       sqrt(SUM(p.w * (pow(p.x - ctr.cx, 2) + pow(p.y - ctr.cy, 2))) / any_value(ctr.tw)) AS radius_deg
FROM p JOIN ctr USING (month, poi_cbg) GROUP BY ALL"""
