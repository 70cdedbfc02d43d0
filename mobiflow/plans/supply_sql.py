"""Reference SQL for the place-supply jobs, as plain DuckDB.

Containment is restated with unnested edges and the classic ray test that
computes the crossing abscissa by division, independent of the sign-based
expressions the Spark jobs use.
"""

from mobiflow.plans.flows_sql import CATEGORY_CASE, LEGACY_CATEGORY_CASE
from mobiflow.plans.metro_sql import COUNTY_LOOKUP

# Edges of every ring: part index pi, ring index ri (1 is the outer ring).
EDGES = """parts AS (
  SELECT geoid, unnest(geometry) AS part, generate_subscripts(geometry, 1) AS pi
  FROM block_group_shapes WHERE geometry IS NOT NULL
),
rings AS (SELECT geoid, pi, unnest(part) AS ring, generate_subscripts(part, 1) AS ri FROM parts),
ks AS (SELECT geoid, pi, ri, ring, unnest(range(1, len(ring))) AS k FROM rings),
edges AS (
  SELECT geoid, pi, ri, ring[k][1] AS x1, ring[k][2] AS y1, ring[k + 1][1] AS x2, ring[k + 1][2] AS y2
  FROM ks
),
boxes AS (
  SELECT geoid, pi, least(min(x1), min(x2)) AS minx, greatest(max(x1), max(x2)) AS maxx,
         least(min(y1), min(y2)) AS miny, greatest(max(y1), max(y2)) AS maxy
  FROM edges WHERE ri = 1 GROUP BY geoid, pi
)"""


def pairs_sql(points_sql: str) -> str:
    """CTE ``pairs``: (source_file, line_no, GEOID) of covered points."""
    return f"""{EDGES},
pts AS ({points_sql}),
cand AS (
  SELECT p.source_file, p.line_no, p.x, p.y, b.geoid, b.pi
  FROM pts p JOIN boxes b ON p.x BETWEEN b.minx AND b.maxx AND p.y BETWEEN b.miny AND b.maxy
),
ring_tests AS (
  SELECT c.source_file, c.line_no, c.geoid, c.pi, e.ri,
    bool_or((e.x2 - e.x1) * (c.y - e.y1) = (c.x - e.x1) * (e.y2 - e.y1)
            AND c.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
            AND c.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge,
    count(*) FILTER (WHERE (e.y1 > c.y) <> (e.y2 > c.y)
            AND c.x < e.x1 + (c.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)) % 2 = 1 AS inside
  FROM cand c JOIN edges e ON c.geoid = e.geoid AND c.pi = e.pi
  GROUP BY ALL
),
part_tests AS (
  SELECT source_file, line_no, geoid, pi,
    bool_or(ri = 1 AND (on_edge OR inside)) AS in_outer,
    bool_or(ri > 1 AND inside AND NOT on_edge) AS in_hole
  FROM ring_tests GROUP BY ALL
),
pairs AS (
  SELECT DISTINCT source_file, line_no, geoid AS GEOID FROM part_tests WHERE in_outer AND NOT in_hole
)"""


_ALL_POINTS = """SELECT source_file, line_no, longitude AS x, latitude AS y FROM poi_places
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL"""


def _categorized(case: str) -> str:
    return f"""SELECT source_file, line_no, placekey, {case.replace('naics_code', 'p.naics_code')} AS category,
       longitude AS x, latitude AS y FROM poi_places p"""


# Every listing with coordinates and each block group covering it.
POINTS_IN_BLOCK_GROUPS = f"""WITH {pairs_sql(_ALL_POINTS)}
SELECT p.source_file, p.line_no, l.placekey, p.GEOID
FROM pairs p JOIN poi_places l USING (source_file, line_no)"""

# Listings with a mapped category and their point.
CATEGORIZED_PLACES = f"""SELECT * FROM ({_categorized(CATEGORY_CASE)}) WHERE category IS NOT NULL"""


def located_sql(case: str = CATEGORY_CASE) -> str:
    """CTE ``located``: categorized listings with each covering block group."""
    return f"""cat AS (SELECT * FROM ({_categorized(case)}) WHERE category IS NOT NULL),
{pairs_sql("SELECT source_file, line_no, x, y FROM cat WHERE x IS NOT NULL AND y IS NOT NULL")},
located AS (SELECT c.*, p.GEOID FROM cat c JOIN pairs p USING (source_file, line_no))"""


def _wide(keys: str, case: str = CATEGORY_CASE) -> str:
    return f"""WITH {located_sql(case)}
SELECT {keys},
  COUNT(*) FILTER (WHERE category = 'Dining') AS Dining,
  COUNT(*) FILTER (WHERE category = 'Education') AS Education,
  COUNT(*) FILTER (WHERE category = 'Health') AS Health,
  COUNT(*) FILTER (WHERE category = 'Maintenance') AS Maintenance,
  COUNT(*) FILTER (WHERE category = 'Recreation') AS Recreation
FROM located GROUP BY {keys}"""


# Listings of each category per block group.
BLOCK_GROUP_TOTALS = _wide("GEOID")

# Listings per block group under the legacy taxonomy.
BLOCK_GROUP_TOTALS_LEGACY = _wide("GEOID", LEGACY_CATEGORY_CASE)

# Per-file listings per block group.
BLOCK_GROUP_COUNTS_BY_FILE = _wide("source_file, GEOID")

# Long-form listings per block group and category.
BLOCK_GROUP_CATEGORY_COUNTS = f"""WITH {located_sql()}
SELECT GEOID, category, COUNT(*) AS n FROM located GROUP BY ALL"""

# Categorized listings no block group covers.
UNMATCHED_PLACES = f"""WITH {located_sql()}
SELECT source_file, line_no, placekey, category,
       CASE WHEN x IS NULL OR y IS NULL THEN 'no_coordinates' ELSE 'outside' END AS reason
FROM cat WHERE (source_file, line_no) NOT IN (SELECT (source_file, line_no) FROM located)"""

# Place ids listed more than once.
RELISTED_PLACES = """SELECT placekey, COUNT(*) AS listings, COUNT(DISTINCT source_file) AS files
FROM poi_places GROUP BY placekey HAVING COUNT(*) > 1"""

# Block groups with geometry and no counted place.
EMPTY_BLOCK_GROUPS = f"""WITH t AS ({BLOCK_GROUP_TOTALS})
SELECT geoid AS GEOID, aland FROM block_group_shapes
WHERE geometry IS NOT NULL AND geoid NOT IN (SELECT GEOID FROM t)"""

# Area centroid per block group from unnested vertices.
BLOCK_GROUP_CENTROIDS = f"""WITH {EDGES},
ring_sums AS (
  SELECT geoid, pi, ri,
         SUM(x1 * y2 - x2 * y1) AS s,
         SUM((x1 + x2) * (x1 * y2 - x2 * y1)) AS mx,
         SUM((y1 + y2) * (x1 * y2 - x2 * y1)) AS my
  FROM edges GROUP BY ALL
),
signed AS (
  SELECT geoid, CASE WHEN ri = 1 THEN 1.0 ELSE -1.0 END AS w, s, mx, my FROM ring_sums
),
tot AS (
  SELECT geoid, SUM(w * abs(s) / 2) AS area, SUM(w * sign(s) * mx / 6) AS mx, SUM(w * sign(s) * my / 6) AS my
  FROM signed GROUP BY geoid
)
SELECT s.geoid AS GEOID, t.mx / t.area AS x, t.my / t.area AS y, coalesce(t.area, 0.0) AS area
FROM block_group_shapes s LEFT JOIN tot t USING (geoid)
WHERE s.geometry IS NOT NULL"""

# Places per category in each top metro area.
METRO_PLACE_SUPPLY = f"""WITH c AS ({BLOCK_GROUP_CATEGORY_COUNTS}),
l AS ({COUNTY_LOOKUP})
SELECT l.msa, c.category, CAST(SUM(c.n) AS BIGINT) AS places,
       SUM(c.n) * 100000.0 / any_value(l.pop) AS per_100k
FROM c JOIN l ON left(c.GEOID, 5) = l.countyfips GROUP BY ALL"""

# Every place listing with its code as text and coordinates as doubles.
PLACE_ROWS = """SELECT source_file, line_no, placekey, CAST(naics_code AS VARCHAR) AS naics_code,
       CAST(longitude AS DOUBLE) AS longitude, CAST(latitude AS DOUBLE) AS latitude
FROM poi_places"""

# First failed geometry check per block group.
GEOMETRY_PROBLEMS = """WITH parts AS (
  SELECT geoid, unnest(geometry) AS part FROM block_group_shapes WHERE geometry IS NOT NULL
),
rings AS (SELECT geoid, unnest(part) AS ring FROM parts),
vertices AS (SELECT geoid, unnest(ring) AS v FROM rings),
ring_flags AS (
  SELECT geoid,
         bool_or(len(ring) > 0 AND ring[1] IS DISTINCT FROM ring[len(ring)]) AS open_ring,
         bool_or(len(ring) < 4) AS short_ring
  FROM rings GROUP BY geoid
),
vertex_flags AS (
  SELECT geoid, bool_or(v IS NULL OR len(v) <> 2 OR v[1] IS NULL OR v[2] IS NULL) AS bad_vertex
  FROM vertices GROUP BY geoid
),
checked AS (
  SELECT s.geoid AS GEOID, CASE
    WHEN s.geometry IS NULL THEN 'null_geometry'
    WHEN coalesce(r.open_ring, false) THEN 'open_ring'
    WHEN coalesce(r.short_ring, false) THEN 'short_ring'
    WHEN coalesce(v.bad_vertex, false) THEN 'bad_vertex'
  END AS problem
  FROM block_group_shapes s LEFT JOIN ring_flags r USING (geoid) LEFT JOIN vertex_flags v USING (geoid)
)
SELECT * FROM checked WHERE problem IS NOT NULL"""
