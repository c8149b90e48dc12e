"""Tests of pre-tokenization, token counts and packing against full-text encoding by the tokenizers library."""

from __future__ import annotations

import random
import struct
from collections import Counter, defaultdict
from itertools import chain, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.comparing import to_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_prose
from tillbook.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from tillbook.llm.pretokens import PreTokenizer, resolve_tokenizer_path
from tillbook.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from tillbook.llm.token_counts import count_tokens

BYTE_LEVEL = resolve_tokenizer_path(COUNTING_TOKENIZER)
WORD_LEVEL = resolve_tokenizer_path(PACKING_TOKENIZER)
REFERENCE_TOKENIZERS = {
    path: Tokenizer.from_file(path) for path in (BYTE_LEVEL, WORD_LEVEL)
}
PRE_TOKENIZERS = {path: PreTokenizer(path) for path in REFERENCE_TOKENIZERS}

FRAGMENTS = [
    *" '.,!\n\t\x85\xa0\x1c　́aslteSΣ7²é",
    "  ",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "<|startoftext|>",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
    ).map("".join)
)
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, random_prose(random.Random(n), n * 7 % 45)) for n in range(150)),
    (150, "long text " * 9000),
]


def encode_with_reference(path: str, text: str | None) -> list[int]:
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


def encode_with_pre_tokenizer(
    pre_tokenizer: PreTokenizer, texts: list[str]
) -> list[list[int]]:
    pre_tokens = pre_tokenizer.split(pa.array(texts, pa.string()))
    ids = pre_tokenizer.encode(pre_tokens.strings.to_pylist())
    return [list(chain(*ids[start:end])) for start, end in pairwise(pre_tokens.bounds)]


@pytest.mark.parametrize("path", REFERENCE_TOKENIZERS, ids=["bytes", "words"])
@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_pre_token_encoding_matches_full_text_encoding(path, texts):
    assert encode_with_pre_tokenizer(PRE_TOKENIZERS[path], texts) == [
        encode_with_reference(path, text) for text in texts
    ]


def test_known_tokenizer_types_split_text_into_words():
    text = pa.array(["It's  fine, ok"])

    assert PRE_TOKENIZERS[BYTE_LEVEL].split(text).strings.to_pylist() == [
        "It",
        "'s",
        " ",
        " fine",
        ",",
        " ok",
    ]
    assert PRE_TOKENIZERS[WORD_LEVEL].split(text).strings.to_pylist() == [
        "It's",
        "fine",
        ",",
        "ok",
    ]


def test_unknown_tokenizer_type_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "other.json"))
    texts = ["word", "two\nlines here", ""]

    assert encode_with_pre_tokenizer(PreTokenizer(path), texts) == [
        tokenizer.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("max_broadcast", [0, 40, 100_000])
def test_token_counts_match_reference_for_any_broadcast_limit(spark, max_broadcast):
    counts_df = count_tokens(documents(spark, ROWS), BYTE_LEVEL, max_broadcast)

    assert to_multiset(counts_df) == to_multiset(
        [
            (
                doc_id,
                len((text or "").encode()),
                len(encode_with_reference(BYTE_LEVEL, text)),
            )
            for doc_id, text in ROWS
        ]
    )


def test_counting_and_packing_handle_empty_input(spark):
    assert count_tokens(documents(spark, []), BYTE_LEVEL).collect() == []
    assert pack_documents(documents(spark, []), WORD_LEVEL, end_id=2).collect() == []


@given(st.lists(st.integers(1, 9), max_size=60))
def test_packer_selects_fill_level_minimizing_sum_of_squares(sizes):
    packer = SumOfSquaresPacker(9)
    fill_levels = defaultdict(int)

    def compute_placement_cost(level, size):
        counts = (
            Counter(fill_levels.values()) - Counter([level]) + Counter([level + size])
        )
        return sum(count**2 for fill_level, count in counts.items() if fill_level < 9)

    for size in sizes:
        candidate_levels = [
            level for level in {0, *fill_levels.values()} if level + size <= 9
        ]
        best_level = min(
            candidate_levels,
            key=lambda level: (compute_placement_cost(level, size), -level),
        )
        bin_id, offset = packer.place(size)

        assert offset == best_level == fill_levels[bin_id]
        fill_levels[bin_id] += size


def test_packing_places_each_token_once_without_gaps(spark):
    chunks = pack_documents(
        documents(spark, ROWS), WORD_LEVEL, end_id=2, window=128
    ).collect()

    expected = [
        (doc_id, start, len(ids), tuple(ids[start : start + 128]))
        for doc_id, ids in (
            (doc_id, [*encode_with_reference(WORD_LEVEL, text), 2])
            for doc_id, text in ROWS
        )
        for start in range(0, len(ids), 128)
    ]
    actual = [
        (c.doc_id, c.start, c.doc_tokens, struct.unpack(f"<{c.length}I", c.token_ids))
        for c in chunks
    ]
    assert to_multiset(actual) == to_multiset(expected)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 128
    assert sum(sequence_lengths.values()) > 0.9 * 128 * len(sequence_lengths)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def serialize_ids(*token_ids):
        return struct.pack(f"<{len(token_ids)}I", *token_ids)

    chunks_df = spark.createDataFrame(
        [
            (1, 2, 1, serialize_ids(7)),
            (1, 0, 2, serialize_ids(5, 6)),
            (2, 0, 4, serialize_ids(1, 2, 3, 4)),
        ],
        "sequence_id long, offset long, length long, token_ids binary",
    )

    assert to_multiset(
        assemble_sequences(chunks_df, pad_id=9, window=8)
    ) == to_multiset(
        [
            (1, 3, serialize_ids(5, 6, 7, 9, 9, 9, 9, 9)),
            (2, 4, serialize_ids(1, 2, 3, 4)),
        ]
    )
