"""Preprocessing pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the dataset directory, which also contains the
`labels` and `benchmark` tables. All stages except the last preserve the input columns, regardless of their names.
Empty input produces empty output, and null text is treated as an empty document.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.batches import checkpoint
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.packing import pack_documents
from tillbook.llm.personal_data import redact_personal_data
from tillbook.llm.pretokens import resolve_tokenizer_path
from tillbook.llm.queries import (
    END_OF_DOCUMENT_ID,
    HOLDOUT_CONDITION,
    PACKING_TOKENIZER,
    TOXICITY_THRESHOLD,
    read_table,
)
from tillbook.llm.shingles import Similarity
from tillbook.llm.span_examples import generate_labelled_spans
from tillbook.llm.tagger import fit_tagger
from tillbook.llm.toxicity import drop_toxic, fit_toxicity
from tillbook.session import get_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the dataset's labelled documents and drop rows predicted to be toxic, regardless of ID."""
    train_labels = read_table(spark, sf_dir, "labels").where(f"NOT {HOLDOUT_CONDITION}")
    return drop_toxic(
        docs,
        fit_toxicity(read_table(spark, sf_dir, "documents"), train_labels),
        TOXICITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping rows with their group's smallest ID or a null ID."""
    return drop_near_duplicates(docs, Similarity(percent=80, words=5))


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark passage, regardless of ID."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII in the text with placeholders and recompute `n_chars` if present. No rows are dropped."""
    redacted = redact_personal_data(docs, fit_tagger(generate_labelled_spans(spark)))
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and return their segments with positions in 4,096-token sequences."""
    segments = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return segments.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlaps),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, checkpointing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    arguments = parser.parse_args()
    run(get_session(), arguments.data).write.parquet(arguments.output)
