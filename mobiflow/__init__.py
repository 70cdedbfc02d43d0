"""Spark-native mobility analytics.

Turns foot-traffic pattern deliveries and place listings into monthly
origin-destination flows between census block groups, metro-level views of
those flows, and counts of places per block group.  Every job is a plain
``DataFrame -> DataFrame`` composition so Catalyst plans it end to end.

Subpackages:

* ``functions``  column expressions (taxonomy, block group codes, visitor maps,
  planar geometry).
* ``sources``    table scans, raw-file scans and sinks.
* ``operators``  reusable DataFrame operators (flows, metro lookup, spatial
  join, supply counts, analytics, graph algorithms).
* ``plans``      complete jobs of ``(spark, data_dir)`` that read the landed
  tables and return a result.
* ``streaming``  incremental and Structured Streaming versions of the jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
