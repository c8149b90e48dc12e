"""Main text extraction from web pages, using a decision tree over shallow features of flat text blocks.

The approach follows Kohlschuetter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features", 2010.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import bounded_sample, map_slices, sanitize_text
from tillbook.llm.html_blocks import extract_text_blocks
from tillbook.llm.text import as_list


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Each child is another node or a boolean leaf prediction."""

    feature: int
    threshold: float
    low: Split | bool
    high: Split | bool


def predict_tree(tree: Split | bool, features: Sequence[float]) -> bool:
    while not isinstance(tree, bool):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree


def build_decision_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Split | bool:
    """Build a tree by recursively choosing the split that minimizes Gini impurity. Ties go to the earlier feature."""
    n_rows = len(labels)
    n_positive = int(labels.sum())
    majority_label = 2 * n_positive >= n_rows
    if not max_depth or n_positive in (0, n_rows):
        return majority_label
    order = np.argsort(features.T, axis=1, kind="stable")
    values = np.take_along_axis(features.T, order, axis=1)
    n_low = np.arange(1, n_rows)
    n_positive_low = np.cumsum(labels[order], axis=1)[:, :-1]
    purity = n_positive_low**2 / n_low + (n_positive - n_positive_low) ** 2 / (
        n_rows - n_low
    )
    purity[
        (values[:, 1:] == values[:, :-1])
        | (np.minimum(n_low, n_rows - n_low) < min_leaf)
    ] = 0
    feature, split_idx = np.unravel_index(purity.argmax(), purity.shape)
    if not purity[feature, split_idx]:
        return majority_label
    child_rows = np.split(order[feature], [split_idx + 1])
    low, high = (
        build_decision_tree(features[rows], labels[rows], max_depth - 1, min_leaf)
        for rows in child_rows
    )
    return (
        low
        if low == high
        else Split(
            int(feature),
            float(values[feature, split_idx : split_idx + 2].mean()),
            low,
            high,
        )
    )


def fit_block_tree(
    labelled_pages: DataFrame,
    max_pages: int = 2000,
    max_depth: int = 8,
    min_leaf: int = 8,
) -> Split | bool:
    """Train the block classifier on at most `max_pages` rows of `html` and `main_blocks` (the article's block texts).

    Nulls are treated as empty. Input with no blocks produces a tree that keeps every block.
    """
    pages = bounded_sample(
        labelled_pages.select(sanitize_text("html"), "main_blocks"), max_pages
    ).collect()
    features, labels = [], []
    for page in pages:
        main_blocks = set(page.main_blocks or ())
        for text, block_features in extract_text_blocks(page.html):
            features.append(block_features)
            labels.append(text in main_blocks)
    return build_decision_tree(
        np.array(features, float), np.array(labels, bool), max_depth, min_leaf
    )


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Return each row's `page_id`, `url` and `text`: the blocks classified as content, space-joined in page order.

    Null or empty pages, and pages without an article, produce empty text. Rows are processed independently, and ids and
    URLs pass through even if null or duplicated. Long pages and malformed markup are parsed in full, other columns are
    ignored, and empty input returns no rows.
    """

    def extract_page_text(html: str) -> str:
        return " ".join(
            text
            for text, features in extract_text_blocks(html)
            if predict_tree(tree, features)
        )

    def extract_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["page_id"],
            batch["url"],
            [extract_page_text(html) for html in as_list(batch["html"])],
        ]

    sanitized_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html"),
    )
    return map_slices(
        sanitized_pages, extract_batch, "page_id long, url string, text string"
    )
