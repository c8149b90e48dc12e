"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import to_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_prose, table
from tests.llm.test_tokens import WORD_LEVEL, encode_with_reference
from tests.llm.test_toxicity import INSULTS, labels
from tillbook.llm.batches import checkpoint

RNG = random.Random(1)
CLEAN_DOCS = {n: random_prose(RNG, 80) for n in range(150)}
TOXIC_DOCS = {
    n: f"{random_prose(RNG, 40)} {INSULTS} {random_prose(RNG, 40)}"
    for n in range(200, 230)
}
QUESTION = random_prose(RNG, 20)
LETTER = random_prose(RNG, 20_000)
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[5],
    301: f"{CLEAN_DOCS[5]} with a postscript",
    302: f"{CLEAN_DOCS[6]} {random_prose(RNG, 16)}",
}
CONTAMINATED_DOCS = {400: f"{random_prose(RNG, 50)} {QUESTION}"}
PII_DOCS = {500: f"{LETTER} write to jo@example.com soon"}
ROWS = [
    *EDGE_CASE_ROWS,
    *(CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS).items(),
]


def write_dataset(spark, data_dir, doc_rows, label_rows, benchmark_rows) -> str:
    documents(spark, doc_rows).withColumn(
        "n_chars", F.length("text").cast("long")
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels(spark, label_rows).write.parquet(f"{data_dir}/labels.parquet")
    table(spark, benchmark_rows, item_id=pa.int64(), text=pa.string()).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    data_dir = write_dataset(
        spark,
        tmp_path,
        ROWS,
        [(n, int(n in TOXIC_DOCS)) for n in CLEAN_DOCS | TOXIC_DOCS],
        [(1, QUESTION)],
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, expected = docs.dtypes, ROWS
    *filters, (_, redact), (_, pack) = corpus_pipeline.STAGES

    for (name, stage), dropped in zip(
        filters, (TOXIC_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS), strict=True
    ):
        docs, expected = checkpoint(stage(spark, docs, data_dir)), [
            row for row in expected if row[0] not in dropped
        ]
        assert (docs.dtypes, to_multiset(docs.select("doc_id", "text"))) == (
            input_dtypes,
            to_multiset(expected),
        ), name

    docs = checkpoint(redact(spark, docs, data_dir))
    expected[-1] = (500, f"{LETTER} write to [EMAIL] soon")
    assert docs.dtypes == input_dtypes
    assert to_multiset(
        docs.select("doc_id", "text").where("n_chars <=> length(text)")
    ) == to_multiset(expected)

    first_segments = (
        pack(spark, docs, data_dir).where("start = 0").select("doc_id", "doc_tokens")
    )
    assert to_multiset(first_segments) == to_multiset(
        [
            (doc_id, len(encode_with_reference(WORD_LEVEL, text)) + 1)
            for doc_id, text in expected
        ]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "null"])
def test_pipeline_handles_empty_input_and_null_text(spark, tmp_path, rows):
    segments = corpus_pipeline.run(spark, write_dataset(spark, tmp_path, rows, [], []))

    assert [(segment.doc_id, segment.length) for segment in segments.collect()] == [
        (1, 1)
    ] * len(rows)
