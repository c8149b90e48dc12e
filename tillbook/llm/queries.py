"""Queries that apply each operator to a full table in a dataset directory, using the production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.archives import (
    extract_pages,
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from tillbook.llm.decontamination import flag_contamination
from tillbook.llm.main_text import extract_main_text, fit_block_tree
from tillbook.llm.near_duplicates import group_near_duplicates
from tillbook.llm.packing import pack_documents
from tillbook.llm.page_examples import generate_labelled_pages
from tillbook.llm.personal_data import PATTERN_KINDS, find_personal_data
from tillbook.llm.pretokens import resolve_tokenizer_path
from tillbook.llm.repetition import evaluate_repetition
from tillbook.llm.shingles import Similarity
from tillbook.llm.span_examples import generate_labelled_spans
from tillbook.llm.substrings import remove_repeated_substrings
from tillbook.llm.tagger import fit_tagger
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.toxicity import fit_toxicity, score_toxicity
from tillbook.sources.scratch import new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.3
# Hold out a quarter of the documents for evaluation. Their labels are never used for training.
HOLDOUT_CONDITION = "crc32(CAST(doc_id AS string)) % 4 <=> 2"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a word 13-gram with a benchmark item, allowing up to two substitutions."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path, END_OF_DOCUMENT_ID
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return evaluate_repetition(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "repeat_chars / greatest(word_chars, 1) AS covered_fraction",
        "longest_repeat",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal counts and a digest of the remainder."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, make the archives seekable, and return each page's record metadata, read back by index."""
    scratch_dir = new_scratch_path(spark, "archives")
    raw_dir = f"{scratch_dir}/written"
    seekable_dir = f"{scratch_dir}/seekable"
    write_archives(read_table(spark, data_dir, "pages"), raw_dir)
    if (
        corrupt_archive := normalise_archives(spark, raw_dir, seekable_dir)
        .where("error IS NOT NULL")
        .first()
    ):
        raise OSError(f"{corrupt_archive.source} is damaged at {corrupt_archive.error}")
    return extract_pages(
        read_records(read_index(spark, seekable_dir), seekable_dir)
    ).drop("url", "payload")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on five-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(percent=85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels outside the holdout set and return each document's toxicity probability and toxic passage count."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        documents,
        read_table(spark, data_dir, "labels").where(f"NOT {HOLDOUT_CONDITION}"),
    )
    return score_toxicity(documents, model).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
        "size(passages) AS n_passages",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the pattern-matched spans."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    detected_spans = find_personal_data(
        read_table(spark, data_dir, "documents"),
        fit_tagger(generate_labelled_spans(spark)),
    )
    return detected_spans.selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(spans, span -> span.kind = '{kind}')) AS long) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({format_spans_sql(f'filter(spans, span -> span.kind IN {PATTERN_KINDS})')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text, with its length in code points."""
    texts = extract_main_text(
        read_table(spark, data_dir, "pages"),
        fit_block_tree(generate_labelled_pages(spark)),
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
