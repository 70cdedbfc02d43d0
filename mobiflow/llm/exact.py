"""Exact de-duplication by Grace hashing.

Texts are equal when they match after deleting white space.  Each task first
folds the copies among its own rows, so a text that makes up a third of the
corpus leaves a task once.  The distinct contents are then dealt out by hash,
and each task folds its share in an open-addressing table that compares
complete contents.  What does not fit the table is partitioned by further hash
bits into spill files, and each file is folded in turn, as deep as needed.
Spill files are anonymous and private to their task, like Spark's own.

Only a group's best row and its size come out of the fold.  They return to the
members through a join on the content's SHA-256, which adaptive execution may
split for a hot text.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.llm.texts import WHITE_SPACE, documents, small_batches, utf8

TABLE_BYTES = 48_000_000
FAN_OUT_BITS = 4
NO_ID = 2**63 - 1

PARTIAL = "key long, content binary, size long, length long, keep_id long"
GROUP = "text_sha256 string, group_size long, keep_id long"


class ContentTable:
    """Open-addressing hash table from complete contents to group facts.

    A record is ``[key, content, size, length, keep_id]``; of two rows the one
    with more code points stays, then the one with the smaller id.
    """

    def __init__(self) -> None:
        self.slots = array("q", [-1]) * 1024
        self.records: list[list] = []
        self.bytes = 0

    def _slot(self, key: int, content: bytes) -> int:
        mask = len(self.slots) - 1
        at = key & mask
        while (found := self.slots[at]) >= 0:
            record = self.records[found]
            if record[0] == key and record[1] == content:
                break
            at = (at + 1) & mask
        return at

    def fold(self, record: list) -> bool:
        """Add a record to the group of its content, if the table has one."""
        found = self.slots[self._slot(record[0], record[1])]
        if found < 0:
            return False
        group = self.records[found]
        group[2] += record[2]
        if (-record[3], record[4]) < (-group[3], group[4]):
            group[3:] = record[3:]
        return True

    def insert(self, record: list) -> None:
        """Start a group for a content the table does not have."""
        self.slots[self._slot(record[0], record[1])] = len(self.records)
        self.records.append(record)
        self.bytes += len(record[1]) + 200
        if 2 * len(self.records) > len(self.slots):
            self.slots = array("q", [-1]) * (2 * len(self.slots))
            for number, (key, content, *_) in enumerate(self.records):
                self.slots[self._slot(key, content)] = number


def grace_fold(records: Iterable[list], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[list]:
    """One record per distinct content, whatever the amount of input.

    Once the table is full it takes no new content: later copies of what it
    holds still fold into it, and everything else goes to spill files.
    """
    table, files = ContentTable(), []
    for record in records:
        if table.fold(record):
            continue
        if not files and (not table.records or table.bytes + len(record[1]) <= table_bytes):
            table.insert(record)
            continue
        if not files:
            files = [tempfile.TemporaryFile() for _ in range(1 << FAN_OUT_BITS)]
        bucket = record[0] >> (60 - FAN_OUT_BITS * (level % 12)) & (len(files) - 1)
        pickle.dump(record, files[bucket], protocol=5)
    yield from table.records
    del table
    for file in files:
        with file:
            if file.tell():
                file.seek(0)
                yield from grace_fold(_spilled(file), table_bytes, level + 1)


def _spilled(file) -> Iterator[list]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _partial_batch(records: list[list]) -> pa.RecordBatch:
    columns = zip(*records, strict=True)
    names = ["key", "content", "size", "length", "keep_id"]
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names
    )


def _in_batches(records: list[list]) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(records), 256):
        yield _partial_batch(records[start : start + 256])


def _fold_own_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = ContentTable()
    for batch in small_batches(batches):
        ids = batch.column("doc_id").to_pylist()
        for doc_id, length, text in zip(ids, batch.column("length").to_pylist(), utf8(batch.column("text")), strict=True):
            content = text.translate(None, WHITE_SPACE)
            key = xxhash.xxh3_64_intdigest(content) >> 1
            record = [key, content, 1, length, NO_ID if doc_id is None else doc_id]
            if not table.fold(record):
                table.insert(record)
        if table.bytes > TABLE_BYTES:
            yield from _in_batches(table.records)
            table = ContentTable()
    yield from _in_batches(table.records)


def _fold_share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def records() -> Iterator[list]:
        for batch in small_batches(batches):
            yield from map(list, zip(*(c.to_pylist() for c in batch.columns), strict=True))

    rows: list[tuple] = []

    def batch() -> pa.RecordBatch:
        digests, sizes, ids = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(digests), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())],
            names=["text_sha256", "group_size", "keep_id"],
        )

    for _, content, size, _, keep_id in grace_fold(records()):
        rows.append((hashlib.sha256(content).hexdigest(), size, None if keep_id == NO_ID else keep_id))
        if len(rows) == 10_000:
            yield batch()
            rows.clear()
    if rows:
        yield batch()


def text_groups(docs: DataFrame) -> DataFrame:
    """One row per distinct text: ``text_sha256, group_size, keep_id``."""
    rows = docs.select("doc_id", "text", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("length"))
    return rows.mapInArrow(_fold_own_rows, PARTIAL).repartition("key").mapInArrow(_fold_share, GROUP)


def group_copies(docs: DataFrame) -> DataFrame:
    """Every document with the row that stays for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Of equal
    texts the longest original stays, then the smallest ``doc_id``.  A null
    text counts as empty, and empty texts are copies of each other.  Rows that
    repeat a ``doc_id`` with equal text stand or fall together; a null
    ``doc_id`` stays only where its group has no other.  Other columns are not
    read.
    """
    bare = F.translate(F.coalesce("text", F.lit("")), WHITE_SPACE.decode(), "")
    members = docs.select("doc_id", F.sha2(bare, 256).alias("text_sha256"))
    return members.join(text_groups(docs), "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies among all documents of the corpus."""
    return group_copies(documents(spark, data_dir))
