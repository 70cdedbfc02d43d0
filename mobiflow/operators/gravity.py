"""Gravity model of flows: log-linear least squares fitted by aggregation.

The model is ``log T_ij = k + a log O_i + b log D_j - c log d_ij`` with
``O_i`` the visits made by origin ``i``, ``D_j`` the places counted in
destination ``j`` and ``d_ij`` the great-circle distance between centroids.
The normal equations need only sums of products of the regressors, which are
one distributed aggregation per month; the 4x4 systems are then solved on
the driver (their size does not depend on the data).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

REGRESSORS = ("one", "log_origin", "log_dest", "log_dist")

FIT_SCHEMA = StructType(
    [
        StructField("month", DateType()),
        StructField("n", LongType()),
        StructField("intercept", DoubleType()),
        StructField("beta_origin", DoubleType()),
        StructField("beta_dest", DoubleType()),
        StructField("beta_distance", DoubleType()),
        StructField("r2", DoubleType()),
    ]
)


def design(flows: DataFrame) -> DataFrame:
    """Add the regressors and ``y = log visitor_count`` to positive flows.

    Expects ``origin_size``, ``dest_size`` and ``km`` columns; flows within
    one block group (zero distance) or with an empty side are left out.
    """
    positive = [F.col(name) > 0 for name in ("km", "origin_size", "dest_size", "visitor_count")]
    usable = flows.where(positive[0] & positive[1] & positive[2] & positive[3])
    return usable.select(
        "month",
        F.lit(1.0).alias("one"),
        F.log(F.col("origin_size").cast("double")).alias("log_origin"),
        F.log(F.col("dest_size").cast("double")).alias("log_dest"),
        F.log(F.col("km")).alias("log_dist"),
        F.log(F.col("visitor_count").cast("double")).alias("y"),
    )


def moment_sums(rows: DataFrame) -> DataFrame:
    """Per month: sums of regressor cross products, of x*y, y and y squared."""
    aggs = [F.count("*").alias("n"), F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("y")).alias("syy")]
    for i, a in enumerate(REGRESSORS):
        aggs.append(F.sum(F.col(a) * F.col("y")).alias(f"xy_{a}"))
        for b in REGRESSORS[i:]:
            aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"xx_{a}_{b}"))
    return rows.groupBy("month").agg(*aggs)


def solve(spark: SparkSession, sums: DataFrame) -> DataFrame:
    """Solve each month's normal equations; one row of coefficients per month."""
    out = []
    k = len(REGRESSORS)
    for r in sums.collect():
        xtx = np.zeros((k, k))
        xty = np.zeros(k)
        for i, a in enumerate(REGRESSORS):
            xty[i] = r[f"xy_{a}"]
            for j in range(i, k):
                v = r[f"xx_{a}_{REGRESSORS[j]}"]
                xtx[i, j] = xtx[j, i] = v
        beta, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
        n = r["n"]
        sst = r["syy"] - r["sy"] ** 2 / n
        sse = r["syy"] - float(beta @ xty)
        r2 = 1.0 - sse / sst if sst > 0 else None
        out.append((r["month"], n, float(beta[0]), float(beta[1]), float(beta[2]), -float(beta[3]), r2))
    return spark.createDataFrame(out, FIT_SCHEMA)
