"""Quality classifier by co-training two views of a document.

One classifier sees only the text's content, as beginnings of its words; the
other only the page: source, language, length and layout.  Both start from the
same labelled documents.  In each round they score all other documents of the
corpus, and what one of them is sure of teaches the other: Spark counts how many
documents with each feature the other view called good or bad, and these counts
choose the features of the next fit and the weights that it starts from.  At the
end a small logistic model, fitted on labelled documents that neither view was
trained on, calibrates the two scores into one probability.

Only the labelled sample (``labelled_rows``, chosen by a hash of the id) and the
counts of the most telling features reach the caller, at any corpus size.  A
document is good if its label says good quality and not toxic.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.llm.texts import documents, small_batches, utf8, written
from mobiflow.sources.tables import read_table

LABELLED_ROWS = 8000
ROUNDS = 3
SURE = 0.98
TAUGHT_SHARE = 0.25
FEATURES = 4000
LEAST_DOCUMENTS = 5
COUNTED_FEATURES = 200_000

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
COLUMNS = ("text", "lang", "source", "n_chars")


def text_view(text: bytes) -> set[bytes]:
    """Content features: the first four and the first six bytes of each word."""
    words = set(text.lower().split())
    return {word[:4] for word in words} | {word[:6] for word in words}


def page_view(text: bytes, lang: str | None, source: str | None, n_chars: int | None) -> set[bytes]:
    """Page features: where the text comes from and how it is laid out."""
    size = max(1, len(text))

    def share(marks: bytes) -> int:
        found = size - len(text.translate(None, marks)) if text else 0
        return round(4 * math.log2(1 + 100 * found / size))

    lines = text.count(b"\n") + 1
    facts = {
        "lang": lang,
        "source": source,
        "chars": int(n_chars or 0).bit_length(),
        "line": (len(text) // lines).bit_length(),
        "upper": share(UPPER),
        "digit": share(DIGITS),
        "stress": share(b"!?"),
        "table": share(b"|\t{}<>=_#*"),
        "stop": share(b".,;:"),
    }
    return {f"{name}={value}".encode() for name, value in facts.items()}


@dataclass
class View:
    """A sparse logistic model over one kind of features."""

    weights: dict[bytes, float] = field(default_factory=dict)
    bias: float = 0.0

    def score(self, features: set[bytes]) -> float:
        return self.bias + sum(map(self.weights.__getitem__, self.weights.keys() & features))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def fit_view(
    rows: list[np.ndarray], labels: np.ndarray, size: int, guessed: np.ndarray | None = None, features: int = FEATURES
) -> np.ndarray:
    """Fit a view on the features that tell the labels apart best.

    ``rows`` hold the numbers of their features, below ``size``.  ``guessed``
    has two rows, for good and bad documents that the other view labelled: how
    many have each feature, and at the end how many there are.  Returns a
    weight for each feature, mostly zero, and the bias at the end.
    """
    owner = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    column = np.concatenate(rows)
    n_good, n_bad = labels.sum() + 1, len(labels) - labels.sum() + 1
    balance = np.where(labels == 1, len(rows) / (2 * n_good), len(rows) / (2 * n_bad))
    good = np.bincount(column, labels[owner], size)
    bad = np.bincount(column, minlength=size) - good
    if guessed is not None:
        good, bad = good + guessed[0, :-1], bad + guessed[1, :-1]
        n_good, n_bad = n_good + guessed[0, -1], n_bad + guessed[1, -1]
    share = (good + bad + 1) / (n_good + n_bad)
    contrast = np.abs(good / n_good - bad / n_bad) / np.sqrt(np.maximum(share * (1 - share), 1e-9))
    contrast[good + bad < LEAST_DOCUMENTS] = 0
    chosen = np.argsort(-contrast, kind="stable")[:features]
    chosen = chosen[contrast[chosen] > 0]
    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))
    column = place[column]
    owner, column = owner[column >= 0], column[column >= 0]
    # Start from the features' odds, brought to scale by the labelled rows.
    odds = np.log((good[chosen] + 1) / n_good) - np.log((bad[chosen] + 1) / n_bad)
    odds *= 10 / max(10, np.abs(np.bincount(owner, odds[column], len(rows))).max(initial=0))
    slope, bias = fit_mix(np.bincount(owner, odds[column], len(rows))[:, None], labels)
    start = slope * odds
    weights = start.copy()
    scale, bias_scale = np.full(len(chosen), 1e-8), 1e-8
    for _ in range(150):
        scores = bias + np.bincount(owner, weights[column], len(rows))
        error = balance * (_sigmoid(scores) - labels) / len(rows)
        slopes = np.bincount(column, error[owner], len(chosen)) + 1e-5 * (weights - start)
        scale += slopes**2
        bias_scale += error.sum() ** 2
        weights -= 0.3 * slopes / np.sqrt(scale)
        bias -= 0.3 * error.sum() / math.sqrt(bias_scale)
    found = np.zeros(size + 1)
    found[chosen], found[-1] = weights, bias
    return found


def fit_mix(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights and bias that turn columns of scores into a probability."""
    inputs = np.column_stack([np.clip(scores, -10, 10), np.ones(len(scores))])
    mix = np.zeros(inputs.shape[1])
    for _ in range(30):
        chance = _sigmoid(inputs @ mix)
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-2 * np.eye(len(mix))
        mix -= np.linalg.solve(curve, inputs.T @ (chance - labels) + 1e-2 * mix)
    return mix


@dataclass
class QualityModel:
    """Two views and the mix of their scores."""

    text: View
    page: View
    mix: np.ndarray

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        """Columns: text score, page score, probability of a good document."""
        found = np.array([(self.text.score(t), self.page.score(p)) for t, p in _views(batch)]).reshape(-1, 2)
        chance = _sigmoid(np.column_stack([np.clip(found, -10, 10), np.ones(len(found))]) @ self.mix)
        return np.column_stack([found, chance])


def _views(batch: pa.RecordBatch) -> Iterator[tuple[set[bytes], set[bytes]]]:
    facts = (batch.column(name).to_pylist() for name in COLUMNS[1:])
    for text, lang, source, n_chars in zip(utf8(batch.column("text")), *facts, strict=True):
        yield text_view(text), page_view(text, lang, source, n_chars)


class FeatureRows:
    """The features of labelled documents as numbers, one list for each view."""

    def __init__(self) -> None:
        self.numbers: tuple[dict[bytes, int], dict[bytes, int]] = {}, {}
        self.rows: tuple[list[np.ndarray], list[np.ndarray]] = [], []

    def add(self, *views: list[bytes]) -> None:
        for numbers, rows, features in zip(self.numbers, self.rows, views, strict=True):
            rows.append(np.array([numbers.setdefault(f, len(numbers)) for f in features], np.int32))

    def guessed(self, side: int, counts: dict[bytes, tuple[int, int]], rows: int) -> np.ndarray:
        """Counts of good and bad documents by feature number, and of all at the end.

        They are scaled down to weigh no more than ``TAUGHT_SHARE`` of ``rows``
        labelled documents: each view is sure only of what it can see, so its
        guesses are no fair sample of the corpus.
        """
        numbers = self.numbers[side]
        at = [numbers.setdefault(feature, len(numbers)) for feature in counts if feature]
        found = np.zeros((2, len(numbers) + 1))
        found[:, at] = np.array([count for feature, count in counts.items() if feature]).reshape(-1, 2).T
        found[:, -1] = counts.get(b"", (0, 0))
        return found * min(1, TAUGHT_SHARE * rows / max(1, found[:, -1].sum()))

    def scores(self, side: int, chosen: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores of the chosen rows under the weights of one view."""
        return np.array([weights[self.rows[side][k]].sum() + weights[-1] for k in chosen.tolist()])

    def view(self, side: int, weights: np.ndarray) -> View:
        """The weights by feature, without zeros."""
        return View({f: float(weights[k]) for f, k in self.numbers[side].items() if weights[k]}, float(weights[-1]))


Counts = dict[bytes, tuple[int, int]]


def cotrain(
    features: FeatureRows, labels: np.ndarray, teach: Callable[[View, View], tuple[Counts, Counts]], rounds: int = ROUNDS
) -> QualityModel:
    """Train both views on labelled rows and on each other's sure guesses.

    ``labels`` is 1 or 0.  ``teach`` takes both views, their scores being log
    odds, and returns for each view how many good and bad documents have a
    feature, as the other view labels them; under the empty feature, how many
    there are.  Every fifth row is kept out for the calibration.
    """
    known = np.arange(len(labels))
    if len(set(labels.tolist())) < 2:
        # With one kind of label there is nothing to tell apart.
        good = not len(known) or labels[0] == 1
        return QualityModel(View(), View(), np.array([0.0, 0.0, 10.0 if good else -10.0]))
    held = known[::5]
    own = np.setdiff1d(known, held)
    if len(set(labels[held].tolist())) < 2 or len(set(labels[own].tolist())) < 2:
        held = own = known
    guessed: list[np.ndarray | None] = [None, None]
    for turn in range(rounds + 1):
        trained = []
        for side in (0, 1):
            rows = [features.rows[side][k] for k in own.tolist()]
            trained.append(fit_view(rows, labels[own], len(features.numbers[side]), guessed[side]))
        checked = np.column_stack([features.scores(side, held, trained[side]) for side in (0, 1)])
        if turn == rounds:
            break
        views = []
        for side in (0, 1):
            slope, bias = fit_mix(checked[:, [side]], labels[held])
            views.append(features.view(side, np.append(slope * trained[side][:-1], slope * trained[side][-1] + bias)))
        guessed = [features.guessed(side, counts, len(own)) for side, counts in enumerate(teach(*views))]
    return QualityModel(*(features.view(side, trained[side]) for side in (0, 1)), fit_mix(checked, labels[held]))


def _with_columns(docs: DataFrame) -> DataFrame:
    """The documents with a null for each page fact that they lack."""
    return docs.withColumns({name: F.lit(None).cast("string") for name in COLUMNS[1:] if name not in docs.columns})


def sure_counts(docs: DataFrame, text: View, page: View, features: int = FEATURES) -> tuple[Counts, Counts]:
    """What each view learns from the documents that the other one is sure of.

    All ``docs`` are scored and counted in Spark.  Of each view's features, the
    ``features`` most telling ones come back.
    """
    views = docs.sparkSession.sparkContext.broadcast((text, page))
    least = math.log(SURE / (1 - SURE))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {(side, good): Counter() for side in (0, 1) for good in (0, 1)}

        def counted() -> pa.RecordBatch:
            rows = [(side, good, *item) for (side, good), tally in found.items() for item in tally.items()]
            columns = zip(*rows, strict=True) if rows else ((), (), (), ())
            kinds = pa.int32(), pa.int32(), pa.binary(), pa.int64()
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, ["side", "good", "feature", "documents"])

        for batch in small_batches(batches):
            for sides in _views(batch):
                for side, view in enumerate(views.value):
                    score = view.score(sides[side])
                    if abs(score) >= least:
                        tally = found[1 - side, int(score > 0)]
                        tally.update(sides[1 - side])
                        tally[b""] += 1
            if sum(map(len, found.values())) > COUNTED_FEATURES:
                yield counted()
                for tally in found.values():
                    tally.clear()
        yield counted()

    counts = written(
        docs.select(*COLUMNS)
        .mapInArrow(count, "side int, good int, feature binary, documents long")
        .groupBy("side", "feature")
        .agg(F.sum(F.expr("documents * good")).alias("good"), F.sum(F.expr("documents * (1 - good)")).alias("bad")),
        "sure-features",
    )
    taught: tuple[Counts, Counts] = {}, {}
    for row in counts.where("feature = X''").collect():
        taught[row.side][b""] = row.good, row.bad
    for side, found in enumerate(taught):
        n_good, n_bad = (n + 1 for n in found.get(b"", (0, 0)))
        share = (F.col("good") + F.col("bad") + 1) / (n_good + n_bad)
        contrast = F.abs(F.col("good") / n_good - F.col("bad") / n_bad) / F.sqrt(F.greatest(share * (1 - share), F.lit(1e-9)))
        telling = counts.where(f"side = {side} and feature <> X'' and good + bad >= {LEAST_DOCUMENTS}")
        for row in telling.orderBy(contrast.desc(), "feature").limit(features).collect():
            found[bytes(row.feature)] = row.good, row.bad
    return taught


def _labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``doc_id, good`` of at most ``rows`` labelled documents, held by the caller."""
    good = F.when(F.col("quality").isNotNull() & F.col("toxic").isNotNull(), (F.col("quality") == 1) & (F.col("toxic") == 0))
    marked = labels.select("doc_id", good.cast("int").alias("good")).where("good is not null and doc_id is not null")
    chosen = (
        marked.groupBy("doc_id")
        .agg(F.min("good").alias("good"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.sparkSession.createDataFrame(chosen.collect(), "doc_id long, good int")


def train_quality(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, rounds: int = ROUNDS) -> QualityModel:
    """Co-train on at most ``labelled_rows`` labelled documents and on all others.

    Several labels of one id count as bad if one of them is.  If several rows
    share a labelled id, one of them is learned from.  Rows without an id have
    no label and take part as the others do.
    """
    docs = _with_columns(docs).select(F.col("doc_id").cast("long"), *COLUMNS)
    chosen = _labelled_sample(docs, labels, labelled_rows)

    def read_views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sides = [[b"\n".join(sorted(side)) for side in sides] for sides in zip(*_views(batch), strict=True)]
            columns = [batch.column("good"), *(pa.array(side, pa.binary()) for side in sides)]
            yield pa.RecordBatch.from_arrays(columns, ["good", "words", "page"])

    rows = (
        docs.join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", "good")
        .agg(F.min_by(F.struct(*COLUMNS), F.xxhash64(*COLUMNS)).alias("row"))
        .select("good", "row.*")
        .mapInArrow(read_views, "good int, words binary, page binary")
        .collect()
    )
    rows.sort(key=lambda row: (row.words, row.page, row.good))
    features = FeatureRows()
    for row in rows:
        features.add(bytes(row.words).split(b"\n"), bytes(row.page).split(b"\n"))
    marks = np.array([row.good for row in rows], float)
    del rows
    others = docs.join(F.broadcast(chosen), "doc_id", "left_anti")
    return cotrain(features, marks, lambda text, page: sure_counts(others, text, page), rounds)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, text_score, page_score, quality, kept`` of every document.

    ``quality`` is the probability of a good document and ``kept`` whether it
    is at least one half.  Null texts count as empty and null page facts as a
    value of their own.
    """
    trained = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            text, page, chance = trained.value.scores(batch).T
            columns = [batch.column("doc_id"), pa.array(text), pa.array(page), pa.array(chance), pa.array(chance >= 0.5)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_score", "page_score", "quality", "kept"])

    schema = "doc_id long, text_score double, page_score double, quality double, kept boolean"
    return _with_columns(docs).select(F.col("doc_id").cast("long"), *COLUMNS).mapInArrow(score, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents of the corpus, learned from its labels."""
    docs = documents(spark, data_dir)
    return score_quality(docs, train_quality(docs, read_table(spark, data_dir, "labels")))
