"""Extract a page's main text with a tree-structured graphical model.

Every block element of a page is content or not. How it looks (tag, names,
text, links) gives evidence for either; how elements nest ties each to its
parent. Sum-product message passing, once from the leaves up and once from
the root down, yields the exact probability of every element, so a two-word
paragraph inside an article is kept and a long notice outside is not.

The weights are learnt from labelled pages by maximum likelihood.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.page_tree import Page, read_page
from cohortlake.llm.staging import without

TAG_GROUPS = ("article", "main", "section", "div", "p", "h1 h2 h3 h4 h5 h6 hgroup", "ul ol menu dl", "li dt dd",
              "nav", "header", "footer address", "aside", "form fieldset label button legend", "table tbody thead tr",
              "td th caption", "figure figcaption", "blockquote pre", "dialog details summary", "body html")
# Words in class, id or role that name a part of a page, by what they name.
NAME_GROUPS = tuple(re.compile(rf"(?:^|[^a-z])(?:{words})(?:[^a-z]|$)") for words in (
    "nav|navbar|navigation|menu|menubar|breadcrumbs?|pagination|pager|toc|tabs?|toolbar",
    "header|masthead|banner|topbar|branding|logo",
    "footer|bottom|copyright|colophon|contentinfo|legal",
    "sidebar|aside|complementary|rail|widgets?|related|recommended|more|popular|trending|tags?",
    "ads?|adverts?|advertisement|advertising|promo|promotion|sponsor|sponsored|sponsors",
    "cookies?|consent|notice|notices|alert|gdpr|privacy|popup|modal|overlay|disclaimer|paywall",
    "comments?|commentlist|reply|replies|respond|discussion|disqus|reviews?",
    "share|sharing|social|follow|subscribe|subscription|newsletter|signup|login|search|form|contact",
    "content|article|post|entry|story|main|text|body|page-content|articlebody|prose"))
TAG_INDEX = {tag: k for k, group in enumerate(TAG_GROUPS) for tag in group.split()}
N_TAGS, N_NAMES = len(TAG_GROUPS), len(NAME_GROUPS)
N_FEATURES = N_TAGS + N_NAMES + 5


def node_features(page: Page) -> list[list[tuple[int, float]]]:
    """Evidence of each element as (feature, value) pairs."""
    found = []
    for node in page.nodes:
        own = [(N_TAGS + N_NAMES, 1.0)]
        if node.tag in TAG_INDEX:
            own.append((TAG_INDEX[node.tag], 1.0))
        if node.names:
            own += [(N_TAGS + k, 1.0) for k, words in enumerate(NAME_GROUPS) if words.search(node.names)]
        if node.text:
            own += [(N_TAGS + N_NAMES + 1, min(1.0, math.log1p(node.text) / 8)),
                    (N_TAGS + N_NAMES + 2, node.linked / node.text),
                    (N_TAGS + N_NAMES + 3, min(1.0, node.stops / 4)), (N_TAGS + N_NAMES + 4, 1.0)]
        found.append(own)
    return found


def _ratio(x: float, same: float, other: float) -> float:
    """Log odds passed over an edge whose ends agree with weight ``same``, else ``other``."""
    x = max(-30.0, min(30.0, x))
    return math.log((math.exp(same + x) + math.exp(other)) / (math.exp(other + x) + math.exp(same)))


def log_odds(page: Page, features: list[list[tuple[int, float]]], weights: list[float], tie: float,
             expected: list[float] | None = None) -> list[float]:
    """Log odds that each element is content, by messages up and then down the tree.

    ``tie`` is the reward when parent and child agree. ``expected`` collects,
    if given, the expected number of agreeing pairs.
    """
    nodes = page.nodes
    own = [sum(weights[k] * v for k, v in row) for row in features]
    up = [0.0] * len(nodes)
    for k in range(len(nodes) - 1, 0, -1):  # parents come first, so this visits children first
        up[k] = _ratio(own[k], tie, 0.0)
        own[nodes[k].parent] += up[k]
    total = own[:]
    for k in range(1, len(nodes)):
        rest = total[nodes[k].parent] - up[k]
        total[k] = own[k] + _ratio(rest, tie, 0.0)
        if expected is not None:
            a, b = max(-30.0, min(30.0, rest)), max(-30.0, min(30.0, own[k]))
            agree = math.exp(tie) * (1 + math.exp(a + b))
            expected.append(agree / (agree + math.exp(a) + math.exp(b)))
    return total


class ContentModel:
    """Weights of the evidence and of agreement between parent and child."""

    def __init__(self, weights: list[float], tie: float):
        self.weights, self.tie = weights, tie

    def extract(self, html: str) -> str:
        """The page's main text: its content blocks in order, one a line."""
        page = read_page(html)
        odds = log_odds(page, node_features(page), self.weights, self.tie)
        return "\n".join(text for node, text in page.blocks if odds[node] > 0)


def labels_of(page: Page) -> list[int]:
    """Labels of a training page: the nearest data-content="1" or "0", itself included."""
    labels: list[int] = []
    for node in page.nodes:
        own = re.search(r'data-content="([01])"', node.attributes)
        labels.append(int(own[1]) if own else labels[node.parent] if labels else 0)
    return labels


def fit(pages: Iterable[str], steps: int = 300, rate: float = 0.15, damping: float = 0.02) -> ContentModel:
    """Maximum-likelihood weights from pages labelled with data-content attributes."""
    data = []
    for html in pages:
        page = read_page(html)
        data.append((page, node_features(page), labels_of(page)))
    weights, tie = np.zeros(N_FEATURES), 1.0
    size = np.full(N_FEATURES + 1, 1e-8)
    for _ in range(steps):
        slope = np.append(-damping * weights, -damping * tie)
        for page, features, labels in data:
            agreeing: list[float] = []
            odds = log_odds(page, features, weights.tolist(), tie, agreeing)
            for row, z, y in zip(features, odds, labels):
                error = y - 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))
                for k, v in row:
                    slope[k] += error * v
            slope[-1] += sum(labels[n.parent] == y for n, y in zip(page.nodes[1:], labels[1:])) - sum(agreeing)
        size += slope**2
        change = rate * slope / np.sqrt(size) * 3
        weights, tie = weights + change[:-1], max(0.0, tie + change[-1])
    return ContentModel(weights.tolist(), float(tie))


def _extract(shared, html_at: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = [model.extract(h.as_py() or "") for h in batch.column(html_at)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "main_text"])
    return run


def extract_main_text(pages: DataFrame, model: ContentModel, html_col: str = "html",
                      into: str = "text") -> DataFrame:
    """``pages`` with the main text of its html in place of the markup.

    White space within a block becomes one space; blocks are joined by line
    feeds. Null and empty pages, and pages without content, get an empty
    text. A column named like ``into`` in the input is replaced.
    """
    keep = without(pages, html_col, into)
    packed = pages.select(F.struct(F.lit(0).alias("_"), *keep).alias("row"), F.col(html_col).alias("html"))
    shared = pages.sparkSession.sparkContext.broadcast(model)
    row_type = packed.schema["row"].dataType.simpleString()
    done = packed.mapInArrow(_extract(shared, 1), f"row {row_type}, main_text string")
    return done.select(*[F.col("row")[c].alias(c) for c in keep], F.col("main_text").alias(into))
