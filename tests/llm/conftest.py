"""Trained model fixtures shared across test modules."""

from __future__ import annotations

import pytest

from tillbook.llm.main_text import Split, fit_block_tree
from tillbook.llm.page_examples import generate_labelled_pages
from tillbook.llm.span_examples import generate_labelled_spans
from tillbook.llm.tagger import Tagger, fit_tagger


@pytest.fixture(scope="session")
def tagger(spark) -> Tagger:
    return fit_tagger(generate_labelled_spans(spark))


@pytest.fixture(scope="session")
def block_tree(spark) -> Split:
    return fit_block_tree(generate_labelled_pages(spark))
