"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a 63-bit key: half of it comes from the text, so equal
texts stand together, and half from the id, so even a text that makes up a
third of the corpus can be divided.  The keys that part the order into equal
bytes are found without sorting: bytes are counted between probes over the
whole key range, then between finer probes inside each interval that still
holds a boundary, until every boundary is near enough.  Then the whole rows
move once, to their place, and each shard is written to a folder of its own.

Each shard is made of pieces of a bounded size, so that no task holds a whole
shard.  Only counts between probes reach the caller: their number depends on the
pieces, not on the rows.  Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.llm.texts import documents, written
from mobiflow.session import scratch_path

SHARDS = 24
PIECE_BYTES = 1 << 30
LEAST_PIECES = 8
PROBE_BITS = 7
KEY_BITS = 63
TOLERANCE = 0.002
ROW_BYTES = 8


def _size(text: Column) -> Column:
    """Bytes that a row counts for."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def _key() -> Column:
    """A row's place in the order of the whole corpus."""
    of_text = F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 33), 32)
    return of_text.bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id"), 32))


def boundaries(rows: DataFrame, parts: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys that part ``rows`` (``key, size``) into ``parts`` of equal bytes.

    A row belongs to the part numbered by how many boundaries its key reaches.
    A boundary is final once the bytes below it are within ``tolerance`` of a
    part's bytes from its target, or once no finer key exists; it is then the
    nearest one there is.  Coarse probes come first, so boundaries fall between
    groups of equal texts where they can.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / parts
    found: dict[int, int] = {}
    width = KEY_BITS
    # The interval of each open boundary: its lowest key and the bytes below it.
    search = {number: (0, 0) for number in range(1, parts)} if total else {}
    while search:
        step = max(0, width - PROBE_BITS)
        start = F.shiftleft(F.shiftrightunsigned("key", width), width) if width < KEY_BITS else F.lit(0)
        counted = (
            rows.where(start.isin(sorted({low for low, _ in search.values()})))
            .groupBy(F.shiftright("key", step).alias("probe"))
            .agg(F.sum("size").alias("bytes"))
            .collect()
        )
        counts = sorted((row["probe"] << step, row["bytes"]) for row in counted)
        lows = [low for low, _ in counts]
        for number, (low, below) in list(search.items()):
            here = counts[bisect_left(lows, low) : bisect_left(lows, low + (1 << width))]
            sums = list(accumulate((size for _, size in here), initial=below))
            target = number * total / parts
            near = min(range(len(sums)), key=lambda k: abs(sums[k] - target))
            if abs(sums[near] - target) <= slack or step == 0:
                after = min(low + (1 << width), (1 << KEY_BITS) - 1)
                found[number] = here[near][0] if near < len(here) else after
                del search[number]
            else:
                at = max(k for k in range(len(here)) if sums[k] <= target)
                search[number] = (here[at][0], sums[at])
        width = step
    return [found[number] for number in sorted(found)]


def _piece(cuts: list[int], pieces: int) -> Column:
    """The number of a key's piece: first its shard is found, then the piece in it."""
    if not cuts:
        return F.lit(0)

    def reached(starts: Column) -> Column:
        return F.size(F.filter(starts, lambda start: start <= F.col("key"))) - 1

    starts = [0, *cuts]
    by_shard = [starts[first : first + pieces] for first in range(0, len(starts), pieces)]
    shard = reached(F.lit([inside[0] for inside in by_shard]))
    return shard * pieces + reached(F.element_at(F.lit(by_shard), shard + 1))


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, pieces: int | None = None) -> DataFrame:
    """Write ``docs`` as ``shards`` shards of near-equal bytes and read them back.

    Shard k is the folder ``shard=k`` of Parquet files.  Returns ``slot, document,
    shard``: ``document`` holds all columns of a row, and ``slot`` counts from 0
    within the shard without gaps.  ``pieces`` is the number of tasks that write
    a shard, by default one for each gigabyte of text and at least eight.

    Null texts count as empty.  Rows without an id and repeated rows each take a
    slot.  An empty table gives an empty result.
    """
    keys = written(docs.select(_key().alias("key"), _size(F.col("text")).alias("size")), "shard-keys")
    if pieces is None:
        total = keys.agg(F.sum("size")).first()[0] or 0
        pieces = max(LEAST_PIECES, -(-total // (shards * PIECE_BYTES)))
    piece = _piece(boundaries(keys, shards * pieces), pieces)
    counts = dict(keys.groupBy(piece.alias("piece")).count().collect())
    before = [0] * (shards * pieces)
    for number in range(1, shards * pieces):
        if number % pieces:
            before[number] = before[number - 1] + counts.get(number - 1, 0)
    rows = docs.select(_key().alias("key"), F.struct(*docs.columns).alias("document")).withColumn("piece", piece.cast("int"))
    # Every piece is one partition, so a row's place in its partition is its place in the piece.
    inside = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = (
        rows.withColumn("shard", F.floor(F.col("piece") / pieces).cast("int"))
        .repartitionById(shards * pieces, "piece")
        .sortWithinPartitions("shard", "key", "document.doc_id", "document.text")
        .select((F.element_at(F.lit(before), F.col("piece") + 1) + inside).alias("slot"), "document", "shard")
    )
    placed.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(placed.schema).parquet(folder)


def shard_documents(docs: DataFrame, shards: int = SHARDS, pieces: int | None = None) -> DataFrame:
    """Shard all documents and report what each shard holds, read from its files.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.
    ``size`` is the text's UTF-8 bytes plus 8, none for a null text.  The law is
    ``bytes``, so a larger number of shards moves documents freely and
    ``grown_shard`` is null.
    """
    text = F.col("document.text")
    return write_shards(docs, scratch_path(docs.sparkSession, "shards"), shards, pieces).select(
        "document.doc_id",
        _size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of the corpus in 24 shards."""
    return shard_documents(documents(spark, data_dir))
