"""Steps of the corpus preparation on rows whose ids repeat or are missing."""

import pytest

import corpus_pipeline
from mobiflow.llm import quality

ITEM = " ".join(f"q{k}" for k in range(40))
# Made-up rows: delivered twice, without an id, and two texts under one id.
ROWS = [
    (1, "delivered twice word for word"), (1, "delivered twice word for word"),
    (None, "a text without any id"), (None, "a text without any id"),
    (2, "shares its id with a leaked text"), (2, ITEM),
    (None, ITEM), (3, "some other text altogether"),
]
CLEAN = [(1, ROWS[0][1]), (2, ROWS[4][1]), (3, ROWS[7][1]), (None, ROWS[2][1])]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)


def left(docs):
    return sorted(((row.doc_id, row.text) for row in docs.collect()), key=lambda row: (row[0] is None, row))


@pytest.mark.parametrize("step", [corpus_pipeline.keep_one_copy, corpus_pipeline.keep_one_near_copy])
def test_one_copy_stays(spark, docs, step):
    assert left(step(spark, docs, "")) == sorted([*CLEAN, (2, ITEM)], key=lambda row: (row[0] is None, row))


def test_only_leaked_rows_go(spark, docs, monkeypatch):
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: benchmark)
    once = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert left(corpus_pipeline.keep_unleaked(spark, once, "")) == CLEAN
    assert len(left(corpus_pipeline.keep_unleaked(spark, docs, ""))) == 6


def test_only_rejected_rows_go(spark, docs, monkeypatch):
    page = quality.View({b"q1": -9.0})
    model = quality.QualityModel(page, quality.View(), quality.np.array([1.0, 0.0, 1.0]))
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: None)
    monkeypatch.setattr(quality, "train_quality", lambda *_: model)
    assert ITEM not in {text for _, text in left(corpus_pipeline.keep_good(spark, docs, ""))}
    assert len(left(corpus_pipeline.keep_good(spark, docs, ""))) == 6
