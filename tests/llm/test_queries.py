"""End-to-end tests of the LLM queries, using production parameters and full dataset tables."""

from __future__ import annotations

import hashlib
import html
import re
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql, to_multiset
from tests.llm import test_repetition, test_substrings
from tests.llm.test_personal_data import find_reference_spans
from tests.llm.test_tokens import BYTE_LEVEL, WORD_LEVEL, encode_with_reference
from tillbook.definitions import load_definition
from tillbook.llm import queries
from tillbook.llm.personal_data import PATTERN_KINDS


def read_rows(dataset_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{dataset_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(small_dataset):
    return read_rows(small_dataset, "documents", "doc_id", "text")


@pytest.mark.parametrize("query", [queries.archive_round_trip, queries.near_duplicates])
def test_query_matches_sql_definition(spark, data_root, query):
    dataset_dir = str(data_root / "sf0.01")

    assert_matches_sql(
        query(spark, dataset_dir),
        load_definition(query.__name__),
        dataset_dir,
        ("documents", "pages"),
    )


def test_contamination_flags_documents_containing_benchmark_items(
    spark, small_dataset, texts
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    benchmark_items = [
        normalize(text) for (text,) in read_rows(small_dataset, "benchmark", "text")
    ]
    expected = {
        doc_id: any(item in normalize(text) for item in benchmark_items)
        for doc_id, text in texts
    }

    result_df = queries.benchmark_contamination(spark, small_dataset).select(
        "doc_id", "contaminated"
    )

    assert any(expected.values()) and dict(result_df.collect()) == expected


def test_packed_chunk_checksums_match_reference_token_ids(spark, small_dataset, texts):
    token_ids = {
        doc_id: [*encode_with_reference(WORD_LEVEL, text), 2] for doc_id, text in texts
    }

    chunks = queries.packed_sequences(spark, small_dataset).collect()

    for chunk in chunks:
        expected_ids = token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(
            struct.pack(f"<{chunk.length}I", *expected_ids)
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(chunk.length for chunk in chunks)
        == total_tokens
        > 0.95 * 4096 * len({chunk.sequence_id for chunk in chunks})
    )


def test_repetition_counts(spark, small_dataset, texts):
    actual = queries.repetition_quality(spark, small_dataset).collect()

    assert {row.doc_id: row[1:6] for row in actual} == {
        doc_id: test_repetition.brute_force(text)[:5] for doc_id, text in texts
    }


def test_substring_digests(spark, small_dataset, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(removed_spans),
            sha256(kept_bytes),
        )
        for doc_id, n_bytes, removed_spans, kept_bytes in test_substrings.brute_force(
            texts, 400
        )
    ]

    assert to_multiset(
        queries.repeated_substrings(spark, small_dataset)
    ) == to_multiset(expected)


def test_toxicity_on_held_out_documents(spark, large_dataset):
    labels = dict(read_rows(large_dataset, "labels", "doc_id", "toxic"))

    scores = queries.toxicity_scores(spark, large_dataset).collect()

    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[0, 1], confusion_matrix[1, 0]
    )


def test_personal_data_digests(spark, small_dataset, texts):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, small_dataset).collect()
    }

    for doc_id, text in texts:
        spans = sorted(find_reference_spans(text), key=lambda span: span[1])
        span_strings, counts = [
            f"{kind}:{start}:{end}" for kind, start, end in spans
        ], Counter(span[0] for span in spans)
        assert rows_by_id[doc_id][1:6] == (
            *(counts[kind] for kind in PATTERN_KINDS),
            sha256(",".join(span_strings).encode()),
        )
        assert set(span_strings) <= set(rows_by_id[doc_id].spans.split(","))


def test_token_counts(spark, small_dataset, texts):
    counts = [
        (doc_id, len(text.encode()), len(encode_with_reference(BYTE_LEVEL, text)))
        for doc_id, text in texts
    ]

    assert to_multiset(queries.token_counts(spark, small_dataset)) == to_multiset(
        [(*row, row[2] > 512) for row in counts]
    )


def test_main_text_matches_article_element(spark, large_dataset):
    def extract_article(page_html):
        markup = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())
        return text, len(text)

    pages = read_rows(large_dataset, "pages", "page_id", "url", "html")

    assert to_multiset(queries.page_main_text(spark, large_dataset)) == to_multiset(
        [(*row[:2], *extract_article(row[2])) for row in pages]
    )
