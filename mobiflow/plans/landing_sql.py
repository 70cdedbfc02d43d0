"""Reference SQL for the landing jobs, as plain DuckDB."""

_PER_FILE = """SELECT file_name, any_value(product) AS product, min(data_month) AS data_month, min(shard) AS shard,
       COUNT(*) AS deliveries, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       arg_max(n_bytes, (landed_at, n_bytes)) AS n_bytes
FROM landed_files"""

# Patterns files covering February to April 2019.
PATTERNS_MANIFEST = f"""SELECT file_name, data_month, shard, deliveries, first_landed_at, last_landed_at, n_bytes
FROM ({_PER_FILE}
  WHERE product = 'patterns' AND data_month BETWEEN DATE '2019-02-01' AND DATE '2019-04-30'
  GROUP BY file_name)"""

# Files, bytes, months and deliveries per product.
PRODUCT_SUMMARY = f"""WITH f AS ({_PER_FILE} GROUP BY file_name)
SELECT product, COUNT(*) AS n_files, CAST(SUM(n_bytes) AS BIGINT) AS total_bytes,
       min(data_month) AS first_month, max(data_month) AS last_month,
       CAST(SUM(deliveries) AS BIGINT) AS n_deliveries
FROM f GROUP BY product"""

# Files landing late or more than once.
LATE_FILES = f"""WITH f AS ({_PER_FILE} GROUP BY file_name),
d AS (
  SELECT *, CAST(floor((epoch(first_landed_at) - epoch(CAST(data_month + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400) AS INTEGER) AS days_late
  FROM f
)
SELECT file_name, product, data_month, first_landed_at, days_late, deliveries
FROM d WHERE days_late > 45 OR deliveries > 1"""
