"""Near-duplicate documents by SimHash, found with pigeonring filtering.

A 64-bit fingerprint is read as a ring of four 16-bit segments.  If two
fingerprints differ in at most t bits, then from some segment on, every chain
of l consecutive segments differs in at most l * t / 4 bits.  For t = 3 the
first segment is therefore equal and the second differs in at most one bit,
so three of its four quarters are equal.  These 28 equal bits are the key on
which candidates meet; the longer chains are checked next, and only what
passes them gets the full comparison.

Documents with the same fingerprint meet once, as one row.  A key that many
fingerprints share is cut into blocks that are compared pair by pair, and a
comparison returns only the links that connect its rows, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.llm.texts import documents, small_batches, utf8, written
from mobiflow.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BLOCK_ROWS = 4096


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle_words)), strict=False))
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 65_536):
        part = np.fromiter(islice(hashes, 65_536), np.dtype("<u8"), min(65_536, count - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits``: each document's fingerprint as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = np.array([fingerprint(t, shingle_words) for t in utf8(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "bits"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, bits long")


def _keyed(nodes: DataFrame) -> DataFrame:
    """Each fingerprint under its 16 keys: four first segments, and for each
    the four ways to leave out a quarter of the second."""
    keys = []
    for turn in range(4):
        ring = f"(shiftrightunsigned(bits, {16 * turn}) | shiftleft(bits, {64 - 16 * turn}))" if turn else "bits"
        for quarter in range(4):
            equal = 0xFFFFFFFF & ~(0xF << (16 + 4 * quarter))
            keys.append(f"({ring} & {equal}L) | {(4 * turn + quarter) << 32}L")
    return nodes.select("node", "bits", F.explode(F.expr(f"array({', '.join(keys)})")).alias("key"))


def _candidates(nodes: DataFrame) -> DataFrame:
    """Fingerprints that share a key, in blocks of bounded size.

    ``low, high`` names a pair of blocks; every two rows of a key meet in one.
    """
    keyed = _keyed(nodes)
    shared = keyed.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    return (
        keyed.join(shared, "key")
        .select("key", "node", "bits", blocks.alias("blocks"), F.pmod(F.xxhash64("bits"), blocks).cast("int").alias("own"))
        .select("key", "node", "bits", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("met"))
        .select("key", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "node", "bits")
    )


def close(one: np.uint64, others: np.ndarray, turn: int, max_bits: int) -> np.ndarray:
    """Which fingerprints pass every chain from segment ``turn`` and the full check."""
    differing = one ^ others
    if turn:
        differing = (differing >> np.uint64(16 * turn)) | (differing << np.uint64(64 - 16 * turn))
    near = np.flatnonzero(np.bitwise_count(differing & np.uint64(0xFFFFFFFF)) <= max_bits // 2)
    if near.size:
        near = near[np.bitwise_count(differing[near] & np.uint64(0xFFFFFFFFFFFF)) <= 3 * max_bits // 4]
        near = near[np.bitwise_count(differing[near]) <= max_bits]
    return near


def _linked(key: int, nodes: np.ndarray, bits: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect the rows of one group as far as they are close."""
    turn, left = (key >> 34) & 3, np.arange(len(bits))
    while left.size:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            at = reached.pop()
            near = close(bits[at], bits[left], turn, max_bits)
            if near.size:
                found = left[near]
                yield from zip(repeat(int(nodes[at])), nodes[found].tolist(), strict=False)
                reached.extend(found)
                left = np.delete(left, near)


def links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``src, dst``: links that connect all fingerprints within ``max_bits``.

    ``nodes`` has one row ``node, bits`` per distinct fingerprint.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys hold for at most 3 differing bits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[np.ndarray] = []
        found: list[tuple[int, int]] = []

        def batch() -> pa.RecordBatch:
            pairs = np.array(found, np.int64).reshape(-1, 2)
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["src", "dst"])

        def compare_groups(columns: list[np.ndarray], whole: bool) -> list[np.ndarray]:
            key, low, high, node, bits = columns
            change = (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
            starts = [0, *(np.flatnonzero(change) + 1).tolist()]
            ends = [*starts[1:], len(key)] if whole else starts[1:]
            for start, end in zip(starts, ends, strict=False):
                if end - start > 1:
                    found.extend(_linked(int(key[start]), node[start:end], bits[start:end], max_bits))
            return [c[starts[-1] :] for c in columns]

        for arrived in batches:
            if not arrived.num_rows:
                continue
            columns = [c.to_numpy() for c in arrived.columns]
            columns[4] = columns[4].view(np.uint64)
            rest = compare_groups([np.concatenate(c) for c in zip(rest, columns, strict=True)] if rest else columns, False)
            yield batch()
        if rest:
            compare_groups(rest, True)
            yield batch()

    group = ["key", "low", "high"]
    return (
        _candidates(nodes)
        .repartition(*group)
        .sortWithinPartitions(*group)
        .mapInArrow(compare, "src long, dst long")
        .distinct()
    )


def group_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document with its fingerprint and its group of near copies.

    Returns ``doc_id, fingerprint, component_id``: 16 hexadecimal digits, and
    the smallest ``doc_id`` that links of at most ``max_bits`` differing bits
    reach.  A null text counts as empty; texts without words have fingerprint
    zero and are linked like any other.  Rows that repeat a ``doc_id`` each
    get a row; other columns are not read.
    """
    found = written(fingerprints(docs, shingle_words), "fingerprints")
    nodes = found.groupBy("bits").agg(F.min("doc_id").alias("node"))
    groups = connected_components(links(nodes.where("node is not null"), max_bits))
    return (
        found.join(nodes, "bits")
        .join(groups.select("node", "component"), "node", "left")
        .select(
            "doc_id",
            F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents of the corpus."""
    return group_near_copies(documents(spark, data_dir))
