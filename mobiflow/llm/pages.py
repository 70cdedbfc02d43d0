"""Main text of web pages by a tree-structured graphical model.

A page is read into a tree of its block elements, with the runs of text as
leaves.  Each node is in one of three states: article, other, or a mixture of
both.  Tag names, words in class and id, links, lengths and punctuation speak
for a state of a node, and pairs of states for a parent and its child.  Messages
that are passed up and down the tree give the exact marginals of every node, so a
paragraph of a reader's comment goes with the comments around it although it
reads like the article.

The weights are fitted to labelled pages by following the gradient of their
likelihood, which the same messages yield.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from html import unescape
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.llm.texts import small_batches
from mobiflow.sources.tables import read_table

BATCH_CHARS = 2_000_000

MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"  # comments
    r"|<(?P<raw>script|style|title|textarea|iframe|noembed|noframes|xmp)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<names>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(class|id|role|itemprop|data-main|data-other)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)
NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Elements that start a new block of text, by kind.
BLOCKS = {
    "article": "article", "main": "main", "section": "section", "nav": "nav", "header": "header", "footer": "footer",
    "aside": "aside", "form": "form", "p": "p", "pre": "p", "blockquote": "quote", "figure": "quote", "figcaption": "quote",
    **dict.fromkeys(("h1", "h2", "h3", "h4", "h5", "h6", "hgroup"), "heading"),
    **dict.fromkeys(("ul", "ol", "dl", "menu", "dir"), "list"), **dict.fromkeys(("li", "dt", "dd"), "item"),
    **dict.fromkeys(("table", "thead", "tbody", "tfoot", "tr"), "table"), **dict.fromkeys(("td", "th", "caption"), "cell"),
    **dict.fromkeys(("html", "body", "div", "center", "address", "details", "summary", "dialog", "fieldset", "legend", "search"), "division"),
}
# Elements whose text a reader never sees, or sees only on a control.
HIDDEN = {"noscript", "template", "select", "datalist", "svg", "button", "object", "audio", "video", "canvas"}
# An element that starts ends an open one of these, unless a list or table lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
BARRIERS = {"li": {"ul", "ol", "menu", "dir"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}
TABLE_PARTS = {"table", "tr", "td", "th", "caption", "thead", "tbody", "tfoot"}

# Words in class, id and role that hint at the purpose of an element.
HINTS = {
    "text": "article content entry story post body main text prose page",
    "menu": "nav navigation navbar menu menubar breadcrumb breadcrumbs toc tabs pagination pager links",
    "head": "header masthead topbar top logo branding",
    "foot": "footer copyright colophon legal imprint bottom",
    "side": "sidebar side aside widget related recommended recommendations trending popular latest teaser complementary",
    "advert": "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner",
    "notice": "cookie cookies consent gdpr notice alert warning popup modal overlay newsletter subscribe signup paywall toast",
    "comment": "comment comments commentlist disqus reply replies respond discussion thread reviews reader",
    "share": "share sharing social follow tools toolbar buttons",
    "form": "form search login",
}
HINT_OF = {word: hint for hint, words in HINTS.items() for word in words.split()}

KINDS = sorted(set(BLOCKS.values()))
FEATURES = {
    name: k
    for k, name in enumerate(
        [f"element {kind}" for kind in KINDS]
        + [f"hint {hint}" for hint in HINTS]
        + [f"text in {kind}" for kind in KINDS]
        + [f"links {level}" for level in range(3)]
        + [f"share {level}" for level in range(3)]
        + [f"length {level}" for level in range(4)]
        + ["element", "text", "sentence", "copyright"]
    )
}
MIXED, ARTICLE, OTHER = range(3)


class Tree(NamedTuple):
    """Nodes of a page, parents first; ``texts`` is None for elements."""

    parents: list[int]
    features: list[set[str]]
    texts: list[str | None]
    linked: list[int]  # characters inside links, of texts
    labels: list[int]  # of texts in labelled pages


def read_page(html: str) -> Tree:
    """The block elements and texts of a page, however broken its markup is."""
    tree = Tree([-1], [{"element", "element division"}], [None], [0], [OTHER])
    open_tags, nodes, labels = ["html"], [0], [OTHER]
    run: list[str] = []
    link_from, linked, hidden = -1, 0, None
    at = 0

    def end_run() -> None:
        nonlocal linked
        text = " ".join("".join(run).split())
        if text:
            tree.parents.append(nodes[-1])
            tree.features.append({"text", f"text in {BLOCKS[open_tags[-1]]}"})
            tree.texts.append(text)
            tree.linked.append(min(linked, len(text)))
            tree.labels.append(labels[-1])
        run.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal link_from
        end_run()
        del open_tags[depth:], nodes[depth:], labels[depth:]
        if link_from >= depth:
            link_from = -1

    def innermost(tags: set[str], barriers: set[str]) -> int:
        for depth in range(len(open_tags) - 1, 0, -1):
            if open_tags[depth] in tags:
                return depth
            if open_tags[depth] in barriers:
                break
        return 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not hidden:
            text = unescape(text)
            run.append(text)
            if link_from >= 0:
                linked += len(text)

    for match in MARKUP.finditer(html):
        add(html[at : match.start()])
        at = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        if hidden:
            hidden = None if match["end"] and tag == hidden else hidden
        elif tag in ("br", "hr"):
            run.append(" ")
            if tag == "hr":
                end_run()
        elif tag == "a":
            link_from = -1 if match["end"] else len(open_tags) - 1
        elif tag in HIDDEN:
            hidden = None if match["end"] or match["names"].endswith("/") else tag
        elif tag not in BLOCKS or tag == "html":
            continue
        elif match["end"]:
            if depth := innermost({tag}, set() if tag in TABLE_PARTS else TABLE_PARTS):
                close(depth)
        else:
            end_run()
            if open_tags[-1] == "p":
                close(len(open_tags) - 1)
            if tag in ENDS and (depth := innermost(ENDS[tag], BARRIERS[tag])):
                close(depth)
            features, label = {"element", f"element {BLOCKS[tag]}"}, labels[-1]
            for name, value in NAMES.findall(match["names"]):
                if name.startswith("data-"):
                    label = ARTICLE if name == "data-main" else OTHER
                features.update(f"hint {HINT_OF[word]}" for word in map(str.lower, NAME_WORDS.findall(value)) if word in HINT_OF)
            open_tags.append(tag)
            nodes.append(len(tree.parents))
            labels.append(label)
            for column, value in zip(tree, (nodes[-2], features, None, 0, label), strict=True):
                column.append(value)
    add(html[at:])
    end_run()
    return tree


def _level(value: float, *bounds: float) -> int:
    return sum(value >= bound for bound in bounds)


class Forest:
    """Several pages as one graph, ready for messages between levels."""

    def __init__(self, trees: list[Tree]) -> None:
        parents, rows, columns = [], [], []
        self.labels, self.texts, self.sizes = [], [], []
        for tree in trees:
            first, n = len(parents), len(tree.parents)
            length = [len(text or "") for text in tree.texts]
            linked = list(tree.linked)
            kinds = [0 if text is None else 1 << label for text, label in zip(tree.texts, tree.labels, strict=True)]
            for node in range(n - 1, 0, -1):
                for sums in (length, linked):
                    sums[tree.parents[node]] += sums[node]
                kinds[tree.parents[node]] |= kinds[node]
            for node, text in enumerate(tree.texts):
                names = tree.features[node] | {f"links {_level(linked[node], 0.2 * length[node] + 1, 0.6 * length[node] + 1)}"}
                if text is None:
                    names.add(f"share {_level(length[node], 0.1 * length[0], 0.5 * length[0])}")
                else:
                    names.add(f"length {_level(len(text), 25, 80, 200)}")
                    if text[-1] in ".!?…。":
                        names.add("sentence")
                    if "©" in text:
                        names.add("copyright")
                columns += [FEATURES[name] for name in names]
                rows += [first + node] * len(names)
            parents += [-1, *(first + parent for parent in tree.parents[1:])]
            self.labels += [{1 << ARTICLE: ARTICLE, 1 << OTHER: OTHER}.get(kind, MIXED) for kind in kinds]
            self.texts += tree.texts
            self.sizes.append(n)
        self.parents = np.array(parents)
        self.features = np.zeros((len(parents), len(FEATURES)), np.float32)
        self.features[rows, columns] = 1
        self.is_text = np.array([text is not None for text in self.texts])
        depth = np.zeros(len(parents), np.int64)
        for node, parent in enumerate(parents):
            if parent >= 0:
                depth[node] = depth[parent] + 1
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])


class Model(NamedTuple):
    """Weights of features by state, and of a parent's state with its child's."""

    nodes: np.ndarray
    edges: np.ndarray


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    most = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - most).sum(axis=axis)) + np.squeeze(most, axis)


def marginals(forest: Forest, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each node's states, and the expected number of each pair of states."""
    below = forest.features @ model.nodes
    below[forest.is_text, MIXED] = -1e4
    sent = np.zeros_like(below)
    for level in forest.levels[:0:-1]:  # upward
        sent[level] = _log_sum(model.edges + below[level, None, :], 2)
        np.add.at(below, forest.parents[level], sent[level])
    above, pairs = np.zeros_like(below), np.zeros((3, 3))
    for level in forest.levels[1:]:  # downward
        parents = forest.parents[level]
        joint = (below[parents] + above[parents] - sent[level])[:, :, None] + model.edges
        above[level] = _log_sum(joint, 1)
        joint += below[level, None, :]
        joint -= joint.max(axis=(1, 2), keepdims=True)
        joint = np.exp(joint)
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    scores = below + above
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True), pairs


def train(pages: Iterable[str], steps: int = 400, rate: float = 0.1, shrink: float = 0.02) -> Model:
    """Fit the model to labelled pages.

    In their HTML, the attribute ``data-main`` marks elements of the article and
    ``data-other`` what inside them does not belong to it.  All pages are held
    in memory, so pass a sample of some thousands at most.
    """
    forest = Forest([read_page(page) for page in pages])
    labels = np.array(forest.labels)
    states = np.eye(3)[labels]
    children = forest.parents >= 0
    seen = np.zeros((3, 3))
    np.add.at(seen, (labels[forest.parents[children]], labels[children]), 1)
    model = Model(np.zeros((len(FEATURES), 3)), np.zeros((3, 3)))
    moments = [[np.zeros_like(part), np.zeros_like(part)] for part in model]
    for step in range(1, steps + 1):
        found, pairs = marginals(forest, model)
        slopes = forest.features.T @ (states - found) - shrink * model.nodes, seen - pairs - shrink * model.edges
        for part, slope, moment in zip(model, slopes, moments, strict=True):  # Adam's steps
            moment[0] = 0.9 * moment[0] + 0.1 * slope
            moment[1] = 0.99 * moment[1] + 0.01 * slope**2
            part += rate * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)
    return model


def sample_pages(versions: int = 8) -> list[str]:
    """The labelled pages of this package, each in several versions with texts of other lengths."""
    text = resources.files("mobiflow.llm").joinpath("labelled_pages.html").read_text(encoding="utf-8")
    rng = random.Random(0)

    def words(match: re.Match) -> str:
        length = max(1, int(int(match[1]) * rng.choice((0.05, 0.3, 1, 1, 3))))
        return ("word " * (length // 5 + 1))[:length].strip() + ("" if match[2] or rng.random() < 0.1 else ".")

    return [re.sub(r"\[(\d+)(-?)\]", words, page) for page in text.split("\n\n")[1:] for _ in range(versions)]


def main_texts(pages: list[str], model: Model) -> list[str]:
    """The article of each page, its blocks parted by an empty line."""
    forest = Forest([read_page(page) for page in pages])
    kept = marginals(forest, model)[0][:, ARTICLE] >= 0.5
    results, at = [], 0
    for size in forest.sizes:
        results.append("\n\n".join(forest.texts[k] for k in range(at, at + size) if kept[k] and forest.texts[k] is not None))
        at += size
    return results


def extract_main_text(pages: DataFrame, model: Model) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page.

    ``pages`` has ``page_id, url, html``; other columns are not read.  A null or
    empty page, and one without an article, has an empty text.  Character
    references are decoded, white space within a block becomes one space, and
    blocks are parted by an empty line.  Repeated rows each give a row.
    """
    weights = pages.sparkSession.sparkContext.broadcast(tuple(model))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = Model(*weights.value)

        def result(rows: list[tuple]) -> pa.RecordBatch:
            ids, urls, pages = zip(*rows, strict=True)
            texts = main_texts(list(pages), fitted)
            columns = [pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string())]
            return pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

        held, size = [], 0
        for batch in small_batches(batches, 32):
            for page_id, url, html in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                held.append((page_id, url, html or ""))
                size += len(html or "")
                if len(held) == 64 or size > BATCH_CHARS:
                    yield result(held)
                    held, size = [], 0
        if held:
            yield result(held)

    found = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all crawled pages."""
    return extract_main_text(read_table(spark, data_dir, "pages"), train(sample_pages()))
