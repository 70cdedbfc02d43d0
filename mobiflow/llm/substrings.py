"""Removal of long repeated passages by de Bruijn compaction.

A run of 35 consecutive words is an edge of a de Bruijn graph, from its first
34 words to its last 34.  A document is a walk over such edges, and a word goes
if one of the edges over it is walked more than once.

Single edges are never counted over the whole corpus.  Every edge has an
anchor: the 8-word run inside it with the smallest hash.  Consecutive edges
with the same anchor form a path of at most 28 edges, which is stored as one
row with its source coordinates.  Joins then sort the paths out:

* the only path through its anchor does not branch, and all its edges repeat
  together, as often as the path does;
* where several paths share an anchor the graph branches.  One source of each
  such path is read again at its coordinates, its edges are counted singly, and
  the outcome holds for every copy of the path.

Copies fold before they are shuffled, so a passage in a third of all documents
is as cheap as one in two.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.llm.texts import documents, small_batches, utf8, written

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
MAX_EDGES = WINDOW_WORDS - ANCHOR_WORDS + 1
BLOCK_EDGES = 1 << 18
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

PATHS = "anchor long, path long, doc_id long, start int, edges int"
EDGES = "anchor long, edge long, path long, offset int, copies long"


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


UP, DOWN = (_powers(base, BLOCK_EDGES + WINDOW_WORDS + 1) for base in (BASE, INVERSE))


class Runs:
    """Hashes of runs of words; a run's hash does not depend on its place."""

    def __init__(self, words: list[bytes]) -> None:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * UP[: len(words)], dtype=np.uint64)])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Mixed hashes of the words from ``start`` to before ``end``."""
        found = (self.sums[end] - self.sums[start]) * DOWN[start]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(29))


def document_paths(words: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """``anchor, path, start, edges`` of a document's paths, block by block."""
    for first in range(0, len(words) - WINDOW_WORDS + 1, BLOCK_EDGES):
        block = words[first : first + BLOCK_EDGES + WINDOW_WORDS - 1]
        runs, count = Runs(block), len(block) - WINDOW_WORDS + 1
        at = np.arange(len(block) - ANCHOR_WORDS + 1)
        hashes = runs.hash(at, at + ANCHOR_WORDS)
        anchors = np.lib.stride_tricks.sliding_window_view(hashes, MAX_EDGES).argmin(axis=1) + np.arange(count)
        starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
        ends = np.append(starts[1:], count)
        paths = runs.hash(starts, ends + WINDOW_WORDS - 1)
        yield hashes[anchors[starts]], paths, starts + first, ends - starts


def _find_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        found, owners = [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")), strict=True):
            for part in document_paths(text.split()):
                found.append(part)
                owners += [doc_id] * len(part[0])
        if found:
            anchor, path, start, edges = map(np.concatenate, zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor.view(np.int64)),
                    pa.array(path.view(np.int64)),
                    pa.array(owners, pa.int64()),
                    pa.array(start, pa.int32()),
                    pa.array(edges, pa.int32()),
                ],
                names=["anchor", "path", "doc_id", "start", "edges"],
            )


def _read_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single edges of branching paths, read at their source coordinates."""
    for batch in small_batches(batches):
        rows = []
        for text, sources in zip(utf8(batch.column("text")), batch.column("sources").to_pylist(), strict=True):
            words = text.split()
            for source in sources:
                start, edges = source["start"], source["edges"]
                at = np.arange(edges)
                hashes = Runs(words[start : start + edges + WINDOW_WORDS - 1]).hash(at, at + WINDOW_WORDS)
                rows += (
                    (source["anchor"], edge, source["path"], offset, source["copies"])
                    for offset, edge in enumerate(hashes.view(np.int64).tolist())
                )
        if rows:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                names=["anchor", "edge", "path", "offset", "copies"],
            )


def repeated_edges(docs: DataFrame) -> DataFrame:
    """``doc_id, start, repeated``: paths with repeated edges.

    ``doc_id`` must be unique and not null, since texts are read again by it.
    Bit k of ``repeated`` says that the 35 words from ``start + k`` also occur
    somewhere else.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    found = written(rows.mapInArrow(_find_paths, PATHS), "word-paths")
    # An anchor that stands once has no repeated edge; most paths end here.
    anchors = (
        found.groupBy("anchor")
        .agg(F.count("*").alias("copies"), F.min("path").alias("least"), F.max("path").alias("greatest"))
        .where("copies > 1")
        .select("anchor", F.expr("least <> greatest").alias("branches"))
    )
    paths = written(found.join(anchors, "anchor"), "shared-anchors")
    whole = paths.where("not branches").select("doc_id", "start", F.expr("shiftleft(1L, edges) - 1").alias("repeated"))
    branching = paths.where("branches")
    sources = (
        branching.groupBy("anchor", "path")
        .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "edges")).alias("source"))
        .groupBy("source.doc_id")
        .agg(F.collect_list(F.struct("source.start", "source.edges", "anchor", "path", "copies")).alias("sources"))
    )
    edges = written(rows.join(sources, "doc_id").select("text", "sources").mapInArrow(_read_edges, EDGES), "path-edges")
    common = edges.groupBy("anchor", "edge").agg(F.sum("copies").alias("copies")).where("copies > 1")
    partly = (
        edges.join(common.select("anchor", "edge"), ["anchor", "edge"])
        .groupBy("anchor", "path")
        .agg(F.sum(F.expr("shiftleft(1L, offset)")).alias("repeated"))
    )
    return whole.union(branching.join(partly, ["anchor", "path"]).select("doc_id", "start", "repeated"))


def _drop_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        counts, removed, kept = [], [], []
        for text, spans in zip(utf8(batch.column("text")), batch.column("spans").to_pylist(), strict=True):
            words = text.split()
            counts.append(len(words))
            if spans:
                cover = np.zeros(len(words) + 1, np.int64)
                for span in spans:
                    bits = np.array([span["repeated"]], "<i8").view(np.uint8)
                    at = np.flatnonzero(np.unpackbits(bits, bitorder="little")) + span["start"]
                    cover[at] += 1
                    cover[at + WINDOW_WORDS] -= 1
                stays = np.cumsum(cover[:-1]) == 0
                words = [words[k] for k in np.flatnonzero(stays).tolist()]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(counts, pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string()),
            ],
            names=["doc_id", "n_words", "n_removed", "kept"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without its words under repeated 35-word runs.

    Returns ``doc_id, n_words, n_removed, kept``; ``kept`` has the remaining
    words joined by one space.  All copies of a passage go, the first too, and
    runs are judged on the texts as they come in.  A null text has no words.
    Rows get a stored key of their own, so ``doc_id`` may be null or repeat;
    other columns are not read.
    """
    keyed = docs.select(F.monotonically_increasing_id().alias("row_key"), F.col("doc_id").cast("long"), "text")
    rows = written(keyed, "keyed-texts")
    edges = repeated_edges(rows.select(F.col("row_key").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row_key")
    spans = edges.groupBy("row_key").agg(F.collect_list(F.struct("start", "repeated")).alias("spans"))
    return (
        rows.join(spans, "row_key", "left")
        .mapInArrow(_drop_words, "doc_id long, n_words long, n_removed long, kept string")
    )


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Word counts and a digest of what stays of every document."""
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages removed from all documents of the corpus."""
    return repeat_digests(documents(spark, data_dir))
