"""Tests of suffix arrays and longest common prefix (LCP) arrays against a naive suffix sort."""

from __future__ import annotations

import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import random_prose
from tillbook.llm.suffixes import (
    build_suffix_array_doubling,
    build_suffix_array_sais,
    compute_permuted_lcp,
)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"abaab", b"\x00", b"\xff"]), max_size=40
    ).map(b"".join)
)
@example(b"a" * 1500)
@example(b"abc" * 700)
def test_suffix_arrays_and_lcp_match_naive_sort(text):
    symbols = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(commonprefix([text[left:], text[right:]]))
        for left, right in pairwise([len(text), *expected])
    ]

    suffix_array = build_suffix_array_sais(symbols)

    assert suffix_array.tolist() == expected
    assert (
        build_suffix_array_doubling(np.append(symbols.astype(int), -1))[1:].tolist()
        == expected
    )
    assert (
        compute_permuted_lcp(symbols, suffix_array)[suffix_array].tolist()
        == expected_lcp
    )


def test_sais_handles_text_spanning_multiple_blocks():
    text = random_prose(random.Random(1), 20_000).encode()

    suffix_array = build_suffix_array_sais(np.frombuffer(text, np.uint8))

    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start : start + 100]
    )
