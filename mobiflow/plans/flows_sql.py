"""Reference SQL for the flow jobs, as plain DuckDB over the landed tables.

Each constant states what a flow job returns in set-based SQL, with the
tables registered as views under their own names.  The tests run both and
compare; the SQL shares no code with the Spark jobs (map validation is a
regular expression here too, but a separate one).
"""

# Strict visitor map: double-quoted keys, whole-number counts, no trailing
# comma, optional whitespace between tokens.
STRICT_MAP_RE = (
    r'\s*\{\s*("[^"\\]*"\s*:\s*(0|-?[1-9][0-9]*)\s*'
    r'(,\s*"[^"\\]*"\s*:\s*(0|-?[1-9][0-9]*)\s*)*)?\}\s*'
)

# Category of a three-digit prefix under the default taxonomy.
CATEGORY_CASE = """CASE
      WHEN substr(naics_code, 1, 3) IN ('445','449','455','458','459','811','812','813') THEN 'Maintenance'
      WHEN substr(naics_code, 1, 3) IN ('456','621','622','623','624') THEN 'Health'
      WHEN substr(naics_code, 1, 3) IN ('611') THEN 'Education'
      WHEN substr(naics_code, 1, 3) IN ('711','712','713') THEN 'Recreation'
      WHEN substr(naics_code, 1, 3) IN ('722') THEN 'Dining'
    END"""

# Category of a three-digit prefix under the legacy taxonomy (449 lost).
LEGACY_CATEGORY_CASE = CATEGORY_CASE.replace("'445','449',", "'445',")

# Foot-traffic rows, one per file line, with the month from the file name.
SCAN = """scan AS (
  SELECT DISTINCT source_file, line_no, naics_code, poi_cbg,
         visitor_home_cbgs, visitor_daytime_cbgs,
         CAST(regexp_extract(source_file, '_([0-9]{4}-[0-9]{2}-01)', 1) AS DATE) AS month,
         CAST(regexp_extract(source_file, '^[^_]*_([^_]*)_', 1) AS INTEGER) AS shard
  FROM foot_patterns
  WHERE contains(source_file, 'Foot')
)"""


def usable_cte(map_column: str, category_case: str = CATEGORY_CASE) -> str:
    """CTEs ``usable`` (rows that feed flows) and ``entries`` (map entries)."""
    return f"""{SCAN},
classified AS (
  SELECT *, {category_case} AS category,
         regexp_replace(poi_cbg, '\\.0$', '') AS bare
  FROM scan
),
usable AS (
  SELECT source_file, line_no, month, shard, category,
         lpad(bare, 12, '0') AS dest, {map_column} AS m
  FROM classified
  WHERE category IS NOT NULL AND naics_code IS NOT NULL
    AND regexp_full_match(bare, '[0-9]{{11,12}}')
    AND {map_column} IS NOT NULL
    AND regexp_full_match({map_column}, '{STRICT_MAP_RE}')
),
entries AS (
  SELECT u.source_file, u.line_no, u.month, u.shard, u.category, u.dest,
         e.key AS origin, CAST(e.value AS BIGINT) AS visitor_count
  FROM usable u, json_each(u.m) e
)"""


def _padded(col: str) -> str:
    return f"CASE WHEN length({col}) < 12 THEN lpad({col}, 12, '0') ELSE {col} END"


def monthly_sql(map_column: str, first: str, last: str, category_case: str = CATEGORY_CASE) -> str:
    """Monthly flows with repeated origins summed."""
    return f"""WITH {usable_cte(map_column, category_case)},
flows AS (
  SELECT month, {_padded('origin')} AS origin_cbg, category, dest AS poi_cbg,
         CAST(SUM(visitor_count) AS BIGINT) AS visitor_count
  FROM entries
  WHERE NOT contains(origin, 'CA') AND month BETWEEN DATE '{first}' AND DATE '{last}'
  GROUP BY ALL
)
SELECT month, origin_cbg, category, poi_cbg, visitor_count,
       ltrim(origin_cbg, '0') || category || ltrim(poi_cbg, '0') AS id
FROM flows"""


# Monthly home flows, January to May 2019.
MONTHLY_HOME_FLOWS = monthly_sql("visitor_home_cbgs", "2019-01-01", "2019-05-01")

# Monthly daytime flows, January 2019.
MONTHLY_DAYTIME_FLOWS = monthly_sql("visitor_daytime_cbgs", "2019-01-01", "2019-01-01")

# Monthly home flows under the legacy taxonomy, repeated origins summed.
MONTHLY_LEGACY_TAXONOMY_FLOWS = monthly_sql(
    "visitor_home_cbgs", "2019-01-01", "2019-05-01", LEGACY_CATEGORY_CASE
)

# Monthly home flows with the last value of a repeated origin per file.
MONTHLY_LEGACY_FLOWS = f"""WITH {usable_cte('visitor_home_cbgs', LEGACY_CATEGORY_CASE)},
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY source_file, dest, category, origin ORDER BY line_no DESC) AS rn
  FROM entries
),
flows AS (
  SELECT month, {_padded('origin')} AS origin_cbg, category, dest AS poi_cbg,
         CAST(SUM(visitor_count) AS BIGINT) AS visitor_count
  FROM ranked
  WHERE rn = 1 AND NOT contains(origin, 'CA')
    AND month BETWEEN DATE '2019-01-01' AND DATE '2019-05-01'
  GROUP BY ALL
)
SELECT month, origin_cbg, category, poi_cbg, visitor_count,
       ltrim(origin_cbg, '0') || category || ltrim(poi_cbg, '0') AS id
FROM flows"""


def shard_sql(map_column: str) -> str:
    """Per-file flows with Canadian origins kept."""
    return f"""WITH {usable_cte(map_column)}
SELECT source_file, shard, month,
       CASE WHEN contains(origin, 'CA') THEN origin ELSE {_padded('origin')} END AS origin_cbg,
       category, dest AS poi_cbg, CAST(SUM(visitor_count) AS BIGINT) AS visitor_count
FROM entries
GROUP BY ALL"""


# Per-file home flows.
SHARD_HOME_FLOWS = shard_sql("visitor_home_cbgs")

# Per-file daytime flows.
SHARD_DAYTIME_FLOWS = shard_sql("visitor_daytime_cbgs")

# Merged entries per file group, with a null row for all-empty groups.
UNAGGREGATED_ENTRIES = f"""WITH {usable_cte('visitor_home_cbgs')},
merged AS (
  SELECT source_file, dest AS poi_cbg, category,
         CASE WHEN contains(origin, 'CA') THEN origin ELSE {_padded('origin')} END AS origin_cbg,
         CAST(SUM(visitor_count) AS BIGINT) AS visitor_count
  FROM entries GROUP BY ALL
),
empty_groups AS (
  SELECT source_file, dest AS poi_cbg, category,
         CAST(NULL AS VARCHAR) AS origin_cbg, CAST(NULL AS BIGINT) AS visitor_count
  FROM usable u
  GROUP BY source_file, dest, category
  HAVING COUNT(*) FILTER (WHERE json_array_length(json_keys(u.m)) > 0) = 0
)
SELECT * FROM merged UNION ALL SELECT * FROM empty_groups"""

# Last-value and summed counts per file group and origin.
MERGED_VISITOR_MAPS = f"""WITH {usable_cte('visitor_home_cbgs')},
tagged AS (
  SELECT source_file, dest AS poi_cbg, category, line_no, visitor_count, origin
  FROM entries
)
SELECT source_file, poi_cbg, category, origin,
       CAST(arg_max(visitor_count, line_no) AS BIGINT) AS last_count,
       CAST(SUM(visitor_count) AS BIGINT) AS sum_count
FROM tagged GROUP BY ALL"""

# Joined map text per file, raw destination and category.
JOINED_MAP_TEXT = f"""WITH {SCAN},
g AS (
  SELECT source_file, poi_cbg, {CATEGORY_CASE} AS category,
         string_agg(visitor_home_cbgs, ',' ORDER BY line_no) AS j,
         COUNT(*) AS n_rows
  FROM scan
  WHERE naics_code IS NOT NULL AND poi_cbg IS NOT NULL AND visitor_home_cbgs IS NOT NULL
    AND {CATEGORY_CASE} IS NOT NULL
  GROUP BY ALL
)
SELECT source_file, poi_cbg, category,
       CASE WHEN length(j) >= 2
            THEN left(j, 1) || regexp_replace(j[2:length(j) - 1], '[{{}}]', '', 'g') || right(j, 1)
            ELSE j END AS text,
       CAST(n_rows AS BIGINT) AS n_rows
FROM g"""

# Entries of every strict home map.
VISITOR_MAP_ENTRIES = f"""WITH {SCAN}
SELECT s.source_file, s.line_no, e.key AS origin, CAST(e.value AS BIGINT) AS visitor_count
FROM scan s, json_each(s.visitor_home_cbgs) e
WHERE s.visitor_home_cbgs IS NOT NULL
  AND regexp_full_match(s.visitor_home_cbgs, '{STRICT_MAP_RE}')"""

# Malformed map cells per row and column.
VISITOR_MAP_REJECTS = f"""WITH {SCAN}
SELECT source_file, line_no, 'visitor_home_cbgs' AS "column", visitor_home_cbgs AS text
FROM scan WHERE visitor_home_cbgs IS NOT NULL
  AND NOT regexp_full_match(visitor_home_cbgs, '{STRICT_MAP_RE}')
UNION ALL
SELECT source_file, line_no, 'visitor_daytime_cbgs', visitor_daytime_cbgs
FROM scan WHERE visitor_daytime_cbgs IS NOT NULL
  AND NOT regexp_full_match(visitor_daytime_cbgs, '{STRICT_MAP_RE}')"""

# Rows set aside by the home-flow job, with the first reason.
QUARANTINED_ROWS = f"""WITH {SCAN},
r AS (
  SELECT source_file, line_no, CASE
    WHEN naics_code IS NULL OR poi_cbg IS NULL OR visitor_home_cbgs IS NULL THEN 'missing_field'
    WHEN {CATEGORY_CASE} IS NULL THEN 'unmapped_category'
    WHEN NOT regexp_full_match(regexp_replace(poi_cbg, '\\.0$', ''), '[0-9]{{11,12}}') THEN 'bad_destination'
    WHEN NOT regexp_full_match(visitor_home_cbgs, '{STRICT_MAP_RE}') THEN 'malformed_map'
  END AS reason
  FROM scan
)
SELECT * FROM r WHERE reason IS NOT NULL"""

# Typed foot-traffic rows.
PATTERN_ROWS = f"""WITH {SCAN}
SELECT source_file, line_no, month, shard, naics_code, poi_cbg,
       visitor_home_cbgs, visitor_daytime_cbgs FROM scan"""

# Rows with industry code, destination and home map.
COMPLETE_PATTERN_ROWS = f"""WITH {SCAN}
SELECT source_file, line_no, month, naics_code, poi_cbg, visitor_home_cbgs FROM scan
WHERE naics_code IS NOT NULL AND poi_cbg IS NOT NULL AND visitor_home_cbgs IS NOT NULL"""

# Category of each distinct industry code.
NAICS_CATEGORIES = f"""SELECT DISTINCT naics_code, substr(naics_code, 1, 3) AS prefix,
       {CATEGORY_CASE} AS category
FROM foot_patterns WHERE naics_code IS NOT NULL"""

# Category of each distinct industry code, legacy taxonomy.
NAICS_CATEGORIES_LEGACY = f"""SELECT DISTINCT naics_code, substr(naics_code, 1, 3) AS prefix,
       {LEGACY_CATEGORY_CASE} AS category
FROM foot_patterns WHERE naics_code IS NOT NULL"""

# Normalised form of each distinct destination code.
NORMALIZED_GEOIDS = """WITH c AS (
  SELECT DISTINCT poi_cbg, regexp_replace(poi_cbg, '\\.0$', '') AS bare
  FROM foot_patterns WHERE poi_cbg IS NOT NULL
), v AS (
  SELECT poi_cbg, CASE WHEN regexp_full_match(bare, '[0-9]{11,12}') THEN lpad(bare, 12, '0') END AS cbg
  FROM c
)
SELECT poi_cbg, cbg, left(cbg, 5) AS county, ltrim(cbg, '0') AS unpadded, cbg IS NOT NULL AS valid
FROM v"""

# Unmapped industry prefixes with rows and visits.
UNMAPPED_INDUSTRIES = f"""WITH s AS (
  SELECT DISTINCT source_file, line_no, naics_code, raw_visit_counts
  FROM foot_patterns WHERE contains(source_file, 'Foot') AND naics_code IS NOT NULL
)
SELECT substr(naics_code, 1, 3) AS prefix, COUNT(*) AS n_rows,
       CAST(SUM(raw_visit_counts) AS BIGINT) AS visits
FROM s WHERE {CATEGORY_CASE} IS NULL GROUP BY 1"""

# Month, label, shard and output name of each foot file.
FILE_MONTHS = """SELECT source_file,
       CAST(regexp_extract(source_file, '_([0-9]{4}-[0-9]{2}-01)', 1) AS DATE) AS month,
       substr(regexp_extract(source_file, '_([0-9]{4}-[0-9]{2}-01)', 1), 6, 2) AS month_label,
       CAST(regexp_extract(source_file, '^[^_]*_([^_]*)_', 1) AS INTEGER) AS shard,
       regexp_replace(source_file, '\\.gz$', '') AS out_name,
       COUNT(DISTINCT line_no) AS n_rows
FROM foot_patterns WHERE contains(source_file, 'Foot') GROUP BY source_file"""

# Rows whose covered UTC month differs from the file's month.
LATE_PATTERN_ROWS = """WITH s AS (
  SELECT DISTINCT source_file, line_no, placekey,
         CAST(regexp_extract(source_file, '_([0-9]{4}-[0-9]{2}-01)', 1) AS DATE) AS month,
         CAST(date_trunc('month', timezone('UTC', date_range_start)) AS DATE) AS row_month
  FROM foot_patterns WHERE contains(source_file, 'Foot')
)
SELECT source_file, line_no, month, row_month, placekey FROM s WHERE row_month <> month"""

# Lines ingested twice and places listed twice in a file.
DUPLICATE_PATTERN_LINES = """SELECT 'same_line' AS kind, source_file, line_no, any_value(placekey) AS placekey,
       COUNT(*) AS n
FROM foot_patterns GROUP BY source_file, line_no HAVING COUNT(*) > 1
UNION ALL
SELECT 'same_place', source_file, CAST(NULL AS BIGINT), placekey, COUNT(DISTINCT line_no)
FROM foot_patterns GROUP BY source_file, placekey HAVING COUNT(DISTINCT line_no) > 1"""

# Monthly home flows in the export's column order.
MONTHLY_HOME_EXPORT = f"""SELECT month, id, visitor_count, poi_cbg, origin_cbg AS visitor_home_cbgs, category
FROM ({MONTHLY_HOME_FLOWS})"""
