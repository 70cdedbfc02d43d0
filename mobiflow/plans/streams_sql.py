"""Reference SQL for the incremental and streaming jobs, as plain DuckDB."""

from mobiflow.plans.flows_sql import MONTHLY_HOME_FLOWS
from mobiflow.plans.supply_sql import BLOCK_GROUP_TOTALS

_FOOT_FILTER = "FROM foot_patterns\n  WHERE contains(source_file, 'Foot')"
_PLACES_FROM = "FROM poi_places p"
assert _FOOT_FILTER in MONTHLY_HOME_FLOWS and _PLACES_FROM in BLOCK_GROUP_TOTALS

# First delivery of each file and the later deliveries skipped.
INGEST_LEDGER = """SELECT file_name,
       arg_min(product, (landed_at, n_bytes)) AS product,
       arg_min(data_month, (landed_at, n_bytes)) AS data_month,
       arg_min(n_bytes, (landed_at, n_bytes)) AS n_bytes,
       min(landed_at) AS landed_at,
       COUNT(*) - 1 AS skipped
FROM landed_files GROUP BY file_name"""

# Monthly home flows over pattern files that appear in the delivery log.
LANDED_MONTHLY_HOME_FLOWS = MONTHLY_HOME_FLOWS.replace(
    _FOOT_FILTER, _FOOT_FILTER + " AND source_file IN (SELECT file_name FROM landed_files)"
)

# Block group totals over places files that appear in the delivery log.
LANDED_BLOCK_GROUP_TOTALS = BLOCK_GROUP_TOTALS.replace(
    _PLACES_FROM, _PLACES_FROM + " WHERE p.source_file IN (SELECT file_name FROM landed_files)"
)

# Deliveries per product and month, landing before the month's close.
DELIVERIES_BY_MONTH = """SELECT product, data_month, COUNT(*) AS deliveries, COUNT(DISTINCT file_name) AS files,
       CAST(SUM(n_bytes) AS BIGINT) AS bytes
FROM landed_files
WHERE landed_at < CAST(data_month + INTERVAL 1 MONTH AS TIMESTAMP) + INTERVAL 90 DAY
GROUP BY ALL"""
