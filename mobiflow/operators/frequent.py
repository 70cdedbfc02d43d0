"""Frequent items of weighted rows from a small mergeable summary.

Each task keeps a bounded number of items per group.  When it has twice as many,
it takes the weight of the first item too many off all of them and forgets
those that fall to zero.  An item thereby loses at most the group's weight
divided by the number of items kept, and this bound holds for the sum over all
tasks too, so their summaries are simply added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENDING_ROWS = 500_000


def trimmed(weights: pd.Series, kept: int) -> tuple[pd.Series, int]:
    """At most ``kept`` items, each less the weight of the next largest, and that weight."""
    if len(weights) <= kept:
        return weights, 0
    limit = weights.nlargest(kept + 1).iloc[-1]
    return weights[weights > limit] - limit, int(limit)


def frequent_items(rows: DataFrame, group: str, item: str, weight: str, share: float, error: float) -> DataFrame:
    """Items that hold at least ``share`` of their group's weight.

    Returns ``group, item, share_est``.  Estimates are at most ``error`` below
    the true share and never above it; every item with ``share`` is there, and
    none below ``share - error``.  While all items fit into the summaries, the
    result is exact.  Weights must not be negative.
    """
    kept = int(1 / error) + 1

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: dict[str, pd.Series] = {}
        totals: dict[str, int] = {}
        lost: dict[str, int] = {}
        pending, size = [], 0

        def add() -> None:
            for name, part in pd.concat(pending).groupby("group"):
                sums = part.groupby("item")["weight"].sum()
                totals[name] = totals.get(name, 0) + int(sums.sum())
                sums = items[name].add(sums, fill_value=0) if name in items else sums
                items[name], less = trimmed(sums, kept) if len(sums) > 2 * kept else (sums, 0)
                lost[name] = lost.get(name, 0) + less
            pending.clear()

        for batch in batches:
            pending.append(batch.to_pandas())
            size += batch.num_rows
            if size >= PENDING_ROWS:
                add()
                size = 0
        if pending:
            add()
        for name, sums in items.items():
            sums = sums[sums > 0]
            found, weights = [*sums.index, None], [*sums.astype("int64"), totals[name]]
            columns = [pa.array([name] * len(found), pa.string()), pa.array(found, pa.string()), pa.array(weights, pa.int64())]
            columns.append(pa.array([0] * len(sums) + [lost[name]], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, ["group", "item", "weight", "lost"])

    given = rows.select(F.col(group).cast("string").alias("group"), F.col(item).cast("string").alias("item"), F.col(weight).cast("long").alias("weight"))
    parts = given.dropna().mapInArrow(summaries, "group string, item string, weight long, lost long").checkpoint()
    sums = parts.where("item is not null").groupBy("group", "item").agg(F.sum("weight").alias("weight"))
    totals = parts.where("item is null").groupBy("group").agg(F.sum("weight").alias("total"), F.sum("lost").alias("lost"))
    kinds = dict(rows.dtypes)
    found = sums.join(totals, "group").where(F.try_divide(F.col("weight") + F.col("lost"), "total") >= share)
    return found.select(
        F.col("group").cast(kinds[group]).alias(group), F.col("item").cast(kinds[item]).alias(item),
        (F.col("weight") / F.col("total")).alias("share_est"),
    )
