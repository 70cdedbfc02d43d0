"""Benchmark decontamination by latent semantic retrieval.

Benchmark items are cut into passages and weighted by TF-IDF, with document
frequencies counted over the whole corpus.  A randomised singular value
decomposition, whose products with the passage matrix run as Spark jobs, gives
a latent space in which passages that share their telling words lie close.
Every document is then read in overlapping windows, which are compared with all
passages by cosine.  What is close is checked on the words: the longest common
subsequence with the item must cover most of it, and its answer must be there.
Rewordings that keep the order of most words are found as well as copies.  An
excerpt of a longer item needs no answer: it is enough that a whole passage is
there nearly word for word.

A benchmark of any size is searched in blocks of items, so the vocabulary and
the latent space that go to the executors are bounded.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.llm.texts import documents, small_batches, utf8
from mobiflow.sources.tables import read_table

PASSAGE_WORDS = 32
WINDOW_WORDS = 40
WINDOW_STEP = 8
COMPONENTS = 256
OVERSAMPLING = 10
POWER_STEPS = 2
BLOCK_ITEMS = 1000
COSINE = 0.5
OVERLAP = 0.6
EXCERPT_OVERLAP = 0.9
ANSWER_WORDS = 5

MARKS = b".,;:!?\"'()[]{}|*_#`<>"


def plain_words(text: bytes) -> list[bytes]:
    """Words without case and punctuation."""
    return text.lower().translate(None, MARKS).split()


def passages(words: list[bytes]) -> list[list[bytes]]:
    """An item's words in half-overlapping passages of bounded length."""
    last = max(0, len(words) - PASSAGE_WORDS)
    starts = {*range(0, last, PASSAGE_WORDS // 2), last}
    return [words[start : start + PASSAGE_WORDS] for start in sorted(starts)]


@dataclass
class Item:
    """A benchmark item and the last words of it that count as its answer."""

    item_id: int
    words: list[bytes]
    answer: list[bytes]


def read_item(item_id: int, text: str | None) -> Item:
    """Split an item; its answer is its last sentence, at least five words."""
    words = plain_words((text or "").encode())
    sentences = [plain_words(part.encode()) for part in re.split(r"[.!?]\s+", text or "")]
    length = max(ANSWER_WORDS, len(sentences[-1]))
    return Item(item_id, words, words[-length:])


def common_length(item: list[bytes], text: list[bytes]) -> int:
    """Length of the longest common subsequence of two word lists.

    One integer holds a row of the usual table, a bit for each word of the item.
    """
    places: dict[bytes, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for match in map(places.get, text, repeat(0)):
        if match:
            taken = row & match
            row = (row + taken) | (row - taken)
    return len(item) - (row & full).bit_count()


def document_counts(docs: DataFrame, vocabulary: set[bytes]) -> tuple[int, dict[bytes, int]]:
    """The number of documents, and how many hold each word of the vocabulary."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in small_batches(batches):
            found[b""] += batch.num_rows
            for text in utf8(batch.column("text")):
                found.update(known.value.intersection(plain_words(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "documents"]
        )

    rows = docs.select("text").mapInArrow(count, "word binary, documents long").groupBy("word").agg(F.sum("documents"))
    counts = {bytes(word): number for word, number in rows.collect()}
    return counts.pop(b"", 0), counts


def passage_rows(spark: SparkSession, items: list[Item], numbers: dict[bytes, int], weights: np.ndarray) -> DataFrame:
    """``terms, values``: the TF-IDF rows of all passages, each of length one."""
    rows = []
    for item in items:
        for passage in passages(item.words):
            counts = Counter(numbers[word] for word in passage)
            values = np.array([n * weights[term] for term, n in counts.items()])
            rows.append((list(counts), (values / (np.linalg.norm(values) or 1)).tolist()))
    return spark.createDataFrame(rows, "terms array<int>, values array<double>")


def _gram_product(matrix: DataFrame, basis: np.ndarray) -> np.ndarray:
    """The product of the passages' Gram matrix with a basis, summed by task."""
    shared = matrix.sparkSession.sparkContext.broadcast(basis)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shared.value.shape)
        for batch in batches:
            for terms, values in zip(batch.column("terms").to_pylist(), batch.column("values").to_pylist(), strict=True):
                row = np.array(values)
                total[terms] += np.outer(row, row @ shared.value[terms])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["part"])

    parts = matrix.coalesce(4).mapInArrow(multiply, "part binary").toLocalIterator()
    return sum(np.frombuffer(bytes(row.part)).reshape(basis.shape) for row in parts)


def latent_space(matrix: DataFrame, terms: int, components: int = COMPONENTS) -> np.ndarray:
    """Leading right singular vectors of the passages, by a randomised range finder."""
    width = min(terms, components + OVERSAMPLING)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((terms, width)))[0]
    for _ in range(POWER_STEPS):
        basis = np.linalg.qr(_gram_product(matrix, basis))[0]
    inside = basis.T @ _gram_product(matrix, basis)
    values, vectors = np.linalg.eigh((inside + inside.T) / 2)
    leading = np.argsort(-values)[: min(components, int((values > 1e-9 * values.max()).sum()))]
    return basis @ vectors[:, leading]


class LeakIndex:
    """One block of benchmark items in its latent space."""

    def __init__(self, items: list[Item], numbers: dict[bytes, int], weights: np.ndarray, space: np.ndarray) -> None:
        self.items, self.numbers = items, numbers
        self.space = np.vstack([space * weights[:, None], np.zeros(space.shape[1])]).astype(np.float32)
        found = [(k, p) for k, item in enumerate(items) for p in passages(item.words)]
        self.owners = np.array([k for k, _ in found])
        self.passages = [p for _, p in found]
        vectors = np.array([self.space[[numbers[w] for w in p]].sum(axis=0) for p in self.passages])
        lengths = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        self.vectors = (vectors / lengths).astype(np.float32)
        self.runs = []
        for texts in ([item.words for item in items], self.passages):
            sizes = np.array([len(words) for words in texts])
            self.runs.append((np.array([numbers[w] for words in texts for w in words]), np.cumsum(sizes) - sizes, sizes))

    def _possible(self, terms: np.ndarray) -> np.ndarray:
        """Passages whose word check can succeed.

        Words that a document lacks anywhere cannot be in a common subsequence,
        so this passes over nothing that the word check would accept.
        """
        present = np.zeros(len(self.space), bool)
        present[terms] = True
        items, excerpts = (np.add.reduceat(present[run], starts, dtype=np.int64) / sizes for run, starts, sizes in self.runs)
        return np.flatnonzero((items >= OVERLAP)[self.owners] | (excerpts >= EXCERPT_OVERLAP))

    def _near(self, terms: np.ndarray) -> Iterator[tuple[int, int]]:
        """Windows and passages that lie close; a window is named by its start."""
        possible = self._possible(terms)
        if not possible.size:
            return
        vectors = self.vectors[possible].T
        steps = -(-len(terms) // WINDOW_STEP)
        padded = np.full((steps + WINDOW_WORDS // WINDOW_STEP - 1) * WINDOW_STEP, len(self.space) - 1)
        padded[: len(terms)] = terms
        padded = padded.reshape(-1, WINDOW_STEP)
        span = WINDOW_WORDS // WINDOW_STEP
        for first in range(0, steps, 1024):
            parts = self.space[padded[first : first + 1024 + span - 1]].sum(axis=1)
            count = len(parts) - span + 1
            windows = sum(parts[k : k + count] for k in range(span))
            lengths = np.linalg.norm(windows, axis=1)
            known = np.flatnonzero(lengths)
            window, passage = np.nonzero(windows[known] @ vectors >= COSINE * lengths[known, None])
            starts = (first + known[window]) * WINDOW_STEP
            yield from zip(starts.tolist(), possible[passage].tolist(), strict=True)

    def _excerpt(self, passage: list[bytes], words: list[bytes], start: int) -> bool:
        """Whether a passage of full length stands nearly whole at a window."""
        text = words[max(0, start - WINDOW_STEP) : start + WINDOW_WORDS + WINDOW_STEP]
        return len(passage) == PASSAGE_WORDS and common_length(passage, text) >= EXCERPT_OVERLAP * PASSAGE_WORDS

    def leaks(self, words: list[bytes]) -> dict[int, float]:
        """Items that a document holds, each with the share of its words."""
        terms = np.fromiter(map(self.numbers.get, words, repeat(len(self.space) - 1)), np.int32, len(words))
        found: dict[int, float] = {}
        for start, passage in self._near(terms):
            item = self.items[self.owners[passage]]
            if found.get(item.item_id, 0) == 1:
                continue
            text = words[max(0, start - len(item.words)) : start + WINDOW_WORDS + len(item.words)]
            share = common_length(item.words, text) / len(item.words)
            whole = share >= OVERLAP and common_length(item.answer, text) >= OVERLAP * len(item.answer)
            if whole or self._excerpt(self.passages[passage], words, start):
                found[item.item_id] = max(share, found.get(item.item_id, 0))
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items inside documents: ``doc_id, item_id, overlap``.

    ``benchmark`` has ``item_id, text``.  ``overlap`` is the share of the
    item's words that the document has in the same order, which is small for an
excerpt of a long item.  Items without words
    and null or empty texts match nothing; items with equal texts are each
    reported; repeated documents each get their rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, overlap double"
    result = spark.createDataFrame([], schema)
    items: list[Item] = []
    listed = benchmark.select("item_id", "text").where("item_id is not null").orderBy("item_id", "text").toLocalIterator()

    def search(block: list[Item]) -> DataFrame:
        numbers = {word: k for k, word in enumerate(sorted({word for item in block for word in item.words}))}
        total, counts = document_counts(rows, set(numbers))
        weights = np.array([math.log((1 + total) / (1 + counts.get(word, 0))) + 1e-3 for word in numbers])
        space = latent_space(passage_rows(spark, block, numbers, weights), len(numbers))
        index = spark.sparkContext.broadcast(LeakIndex(block, numbers, weights, space))

        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                found = [
                    (doc_id, item_id, share)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")), strict=True)
                    for item_id, share in index.value.leaks(plain_words(text)).items()
                ]
                if found:
                    columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.int64(), pa.float64()), strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "overlap"])

        return rows.mapInArrow(look, schema)

    for item_id, text in listed:
        item = read_item(item_id, text)
        if item.words:
            items.append(item)
        if len(items) == BLOCK_ITEMS:
            result, items = result.union(search(items)), []
    return result.union(search(items)) if items else result


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items inside all documents of the corpus."""
    return find_leaks(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
