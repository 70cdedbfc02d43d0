"""Helpers shared by the corpus operators: table scans and Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mobiflow.session import scratch_path
from mobiflow.sources.tables import read_table

# Word separators of every corpus operator: space, tab, line feed, vertical
# tab, form feed, carriage return.  ``bytes.split()`` splits on exactly these.
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: ``doc_id, text, lang, source, n_chars``."""
    return read_table(spark, data_dir, "documents")


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that what a task holds for its output stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes]:
    """Whole texts of a column as UTF-8; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the cluster's shared folder and read it back.

    This cuts the lineage and lets several later steps read the rows without
    computing them again; a lost executor loses none of it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for their own code; the other bytes
    take the code points from 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(0x100) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(0x100 + k) for k, byte in enumerate(others)}


# Longer words are encoded each time: few return, and they would fill the memory.
LONGEST_REMEMBERED = 48


def forget_recent(known: dict, limit: int) -> None:
    """Bound a memory of words: once full, the half that came last goes.

    Frequent words come early, so most of what is looked up again stays.
    """
    if len(known) >= limit:
        for _ in range(limit // 2):
            known.popitem()
