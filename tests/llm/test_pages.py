"""Main text of pages: labelled pages kept out of training, and odd markup."""

import re

import numpy as np
import pytest

from mobiflow.llm import pages

SCHEMA = "page_id long, url string, html string, text string, n_chars string"


@pytest.fixture(scope="module")
def model():
    return pages.train(pages.sample_pages())


def test_held_out_pages():
    samples = pages.sample_pages(versions=4)
    right = texts = 0
    for fold in range(5):
        held = [page for k, page in enumerate(samples) if k // 4 % 5 == fold]
        fitted = pages.train([page for k, page in enumerate(samples) if k // 4 % 5 != fold], steps=150)
        forest = pages.Forest([pages.read_page(page) for page in held])
        states = pages.marginals(forest, fitted)[0].argmax(axis=1)
        right += ((states == forest.labels) & forest.is_text).sum()
        texts += forest.is_text.sum()
    assert right / texts > 0.9


def test_marginals_match_enumeration(model):
    page = "<nav><a>Home</a></nav><div>One sentence here.<p>Two</p></div>"
    forest = pages.Forest([pages.read_page(page)])
    scores = forest.features @ model.nodes
    scores[forest.is_text, pages.MIXED] = -1e4
    n = len(forest.parents)
    weights = np.zeros((n, 3))
    for states in np.ndindex(*[3] * n):
        score = sum(scores[k, s] for k, s in enumerate(states))
        score += sum(model.edges[states[forest.parents[k]], states[k]] for k in range(1, n))
        for k, s in enumerate(states):
            weights[k, s] += np.exp(score)
    assert np.allclose(pages.marginals(forest, model)[0], weights / weights.sum(axis=1, keepdims=True), atol=1e-4)


# Made-up pages with broken markup, comments, hidden parts and nested blocks.
ODD = {
    "<nav><a>Menu</a></nav><article><h1>A &amp; B</h1><p><b>One<br>two.<p>Th<i>r</i>ee &lt;p&gt; &amp four.</article><footer>© Us</footer>": "A & B\n\nOne two.\n\nThree <p> & four.",
    "<article><p title='a>b'>First  \n one.</p><!-- <p>no</p> --><script>var t='</p><p>no'</script><style>p{}</style><p>Second one.": "First one.\n\nSecond one.",
    "<article><div>Before.<p>Inside.</p>After.</div><ul><li>Item one.<li>Item two.</ul></article><section class=comments><p>I liked this article a lot.</p></section>": "Before.\n\nInside.\n\nAfter.\n\nItem one.\n\nItem two.",
    None: "", "": "", " \n": "", "<": "", "<nav><a>Menu</a></nav>": "",
}


def test_odd_markup(spark, model):
    rows = [(k, "u", html, None, "x") for k, html in enumerate(ODD)] * 2
    found = pages.extract_main_text(spark.createDataFrame(rows, SCHEMA).repartition(3), model).collect()
    assert len(found) == 2 * len(ODD)
    for page_id, _, text, n_chars in found:
        want = list(ODD.values())[page_id]
        assert (text, n_chars) == (want, len(want)) or page_id == 6  # a lone bracket may be text
    assert pages.extract_main_text(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_long_and_deep_pages(model):
    body = "<p>A sentence of the article.</p>" * 20_000
    assert pages.main_texts([f"<article>{body}</article>"], model)[0].count("\n\n") == 19_999
    assert pages.main_texts(["<div>" * 3000 + "deep"], model)[0] in ("deep", "")


def test_articles_of_crawled_pages(spark, small_dir, model):
    """The crawled pages keep their article in one element, which a pattern can read."""
    from html import unescape

    table = spark.read.parquet(f"{small_dir}/pages.parquet")
    html = {row["page_id"]: row["html"] for row in table.collect()}
    for row in pages.extract_main_text(table, model).collect():
        article = re.search("<article>(.*?)(</article>|$)", html[row["page_id"]], re.DOTALL)
        blocks = re.split("</?(?:p|h1)>", article[1].replace("<br>", " ")) if article else []
        texts = [" ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks]
        assert row["text"] == "\n\n".join(filter(None, texts))
