"""Monthly flows that stay right when delivered files are withdrawn or replaced.

For every file its usable lines are stored with their parsed maps, and for every
month the sums of its files.  A change takes the entries of the file's old lines
off the month and adds those of the new ones, so unchanged files are not read
again.  Entries are summed once, by month: a line with its map is much smaller than
its entries, so sums per file would cost more than they save.  Each flow also
counts the map entries behind it: one that no entry supports any more goes, and
one whose visitors add up to zero stays.

A run writes all it stores into folders of its own number, and last the versions
of the changed files.  Only then do readers see the run; one that stopped earlier
is written over by the next.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.functions.geoids import flow_id, is_canadian, pad_origin
from mobiflow.operators.flows import FLOW_KEY, explode_visits, usable_rows
from mobiflow.operators.joins import sized_broadcast
from mobiflow.sources.patterns import FOOT_MARKER, file_month, in_months

# Up to this many new versions are named to the scan of the lines, so that it skips the folders of others.
NAMED_VERSIONS = 1000

VERSIONS = "source_file string, version string, month date, run long"
SUMS = "origin_cbg string, category string, poi_cbg string, visitor_count long, entries long, month date, run long"
FILE_LINES = "source_file string, category string, poi_cbg string, visits map<string,bigint>, month date, run long"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException:
        return spark.range(0).select(F.lit(None).cast(f"struct<{schema}>").alias("row")).select("row.*")


def _in_folders(stored: DataFrame, wanted: DataFrame) -> DataFrame:
    """Stored rows of the months and runs in ``wanted``.

    Each pair is one folder.  They are named in the filter, as a join would read
    the other folders too.
    """
    folder = F.concat_ws("/", F.col("month").cast("string"), F.col("run").cast("string"))
    names = [row[0] for row in wanted.select(folder).distinct().collect()]
    return stored.where(folder.isin(names))


class MonthlyFlows:
    """A stored table of monthly home flows, kept current by file changes."""

    def __init__(self, spark: SparkSession, state_dir: str, months: Iterable[str]) -> None:
        self.spark, self.state, self.months = spark, state_dir.rstrip("/"), tuple(months)

    def versions(self) -> DataFrame:
        """``source_file, version, month, run`` of each file's last change; a withdrawn file has no version."""
        changes = _stored(self.spark, f"{self.state}/versions", VERSIONS)
        last = F.max_by(F.struct("version", "month", "run"), "run").alias("last")
        return changes.groupBy("source_file").agg(last).select("source_file", "last.*")

    def _month_sums(self, months: Iterable[str] | None = None) -> DataFrame:
        """Sums of each of these months (``YYYY-MM``; default: all), from the last finished run that changed it."""
        changes = _stored(self.spark, f"{self.state}/versions", VERSIONS)
        current = changes.groupBy("month").agg(F.max("run").alias("run")).where(in_months("month", months))
        return _in_folders(_stored(self.spark, f"{self.state}/months", SUMS), current)

    def apply(self, changes: DataFrame, lines: DataFrame) -> None:
        """Take, replace or withdraw files.

        ``changes`` has one row per changed file, ``source_file, version``; a null
        version withdraws the file.  A version that is already in the table, and
        the withdrawal of an unknown file, change nothing.  ``lines`` are pattern
        rows with ``source_file`` and ``version``; only those of new versions
        are read, and if the table is stored by these columns, only their folders.
        """
        known = self.versions()
        month = file_month("source_file")
        news = (
            changes.select("source_file", "version").distinct()
            .where(F.col("source_file").contains(FOOT_MARKER) & in_months(month, self.months))
            .join(known.select("source_file", F.col("version").alias("held"), F.col("run").alias("held_run")), "source_file", "left")
            .where(~F.col("version").eqNullSafe(F.col("held")))
            .withColumn("month", month)
            .persist()
        )
        if news.isEmpty():
            news.unpersist()
            return
        run = 1 + (known.agg(F.max("run")).first()[0] or 0)
        changed = sized_broadcast(news)
        versions = [row[0] for row in news.select("version").dropna().distinct().limit(NAMED_VERSIONS + 1).collect()]
        if len(versions) <= NAMED_VERSIONS:
            lines = lines.where(F.col("version").isin(versions))
        rows = usable_rows(lines.join(changed, ["source_file", "version"], "left_semi"), months=self.months)
        self._write(rows.select("source_file", "month", "category", "poi_cbg", "visits"), "lines", run)

        stored = _stored(self.spark, f"{self.state}/lines", FILE_LINES)
        old = news.where("held is not null").select("source_file", "month", F.col("held_run").alias("run"))
        gone = _in_folders(stored, old).join(sized_broadcast(old), ["source_file", "month", "run"], "left_semi")
        signed = stored.where(F.col("run") == run).withColumn("sign", F.lit(1)).unionByName(gone.withColumn("sign", F.lit(-1)))
        entries = (
            explode_visits(signed).where(~is_canadian("origin")).withColumn("origin_cbg", pad_origin("origin"))
            .select(*FLOW_KEY, (F.col("visitor_count") * F.col("sign")).alias("visitor_count"), F.col("sign").cast("long").alias("entries"))
        )
        months = [row[0] for row in news.select(F.date_format("month", "yyyy-MM")).distinct().collect()]
        merged = (
            self._month_sums(months).select(*FLOW_KEY, "visitor_count", "entries").unionByName(entries)
            .groupBy(*FLOW_KEY).agg(F.sum("visitor_count").alias("visitor_count"), F.sum("entries").alias("entries"))
            .where("entries > 0")
        )
        self._write(merged, "months", run)
        news.select("source_file", "version", "month", F.lit(run).alias("run")).write.mode("append").parquet(f"{self.state}/versions")
        news.unpersist()

    def _write(self, df: DataFrame, name: str, run: int) -> None:
        df.write.mode("overwrite").partitionBy("month").parquet(f"{self.state}/{name}/run={run}")

    def table(self) -> DataFrame:
        """The flows of all lines that are valid now."""
        flows = self._month_sums().withColumn("id", flow_id("origin_cbg", "category", "poi_cbg"))
        return flows.select(*FLOW_KEY, "visitor_count", "id")
