"""Count tokens per document without materializing each document's token ids."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    SLICE_BYTES,
    checkpoint,
    select_document_texts,
    map_slices,
)
from tillbook.llm.pretokens import PreTokenizer
from tillbook.llm.text import as_list, build_struct_lists, sum_per_text

_MAX_BROADCAST_PRE_TOKEN_BYTES = 64
_FREQUENCIES_SCHEMA = "doc_id long, n_bytes long, common_tokens long, rare array<struct<pre_token: string, frequency: long>>"


def count_tokens(
    documents: DataFrame, tokenizer_path: str, max_broadcast: int = 500_000
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes` and `n_tokens`, the token count of its full text.

    Subword pieces are counted once per distinct pre-token in the corpus, joined to each document's pre-token
    frequencies and summed. Word frequencies make that join highly skewed, so up to `max_broadcast` frequent pre-tokens
    use a broadcast lookup and the rest use a shuffle join. The result does not depend on the split.

    Null and empty texts have zero tokens. Each row is counted independently, even if its id is null or duplicated.
    Long texts are never truncated, other columns are ignored, and an empty input returns no rows.
    """
    texts = select_document_texts(documents)
    piece_counts = checkpoint(count_pieces_per_pre_token(texts, tokenizer_path))
    common_piece_counts = documents.sparkSession.sparkContext.broadcast(
        _collect_frequent_pre_tokens(piece_counts, max_broadcast)
    )
    document_counts = map_slices(
        texts,
        partial(
            _count_pre_token_frequencies,
            PreTokenizer(tokenizer_path),
            common_piece_counts,
        ),
        _FREQUENCIES_SCHEMA,
    )
    frequencies = checkpoint(
        document_counts.withColumn("row", F.monotonically_increasing_id())
    )
    rare_token_counts = (
        frequencies.select("row", F.inline("rare"))
        .join(piece_counts, "pre_token")
        .groupBy("row")
        .agg(F.expr("sum(frequency * n_pieces) AS rare_tokens"))
    )
    return frequencies.join(rare_token_counts, "row", "left").selectExpr(
        "doc_id", "n_bytes", "common_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )


def count_pieces_per_pre_token(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct `pre_token` in the `text` column with its `occurrences` and `n_pieces`."""
    tokenizer = PreTokenizer(tokenizer_path)

    def count_occurrences(batch: pa.RecordBatch) -> list:
        return tokenizer.split(batch["text"]).strings.value_counts().flatten()

    def count_pieces(batch: pa.RecordBatch) -> list:
        return [
            *batch.columns,
            [
                len(token_ids)
                for token_ids in tokenizer.encode(as_list(batch["pre_token"]))
            ],
        ]

    pre_token_counts = (
        map_slices(
            texts.select("text"),
            count_occurrences,
            "pre_token string, occurrences long",
            2 * SLICE_BYTES,
        )
        .groupBy("pre_token")
        .agg(F.expr("sum(occurrences) AS occurrences"))
    )
    return map_slices(
        pre_token_counts,
        count_pieces,
        "pre_token string, occurrences long, n_pieces long",
    )


def _collect_frequent_pre_tokens(piece_counts: DataFrame, limit: int) -> dict[str, int]:
    """Collect piece counts for up to `limit` short, frequent pre-tokens. A histogram sets the cutoff to avoid a full sort."""
    short_pre_tokens = piece_counts.where(
        F.octet_length("pre_token") <= _MAX_BROADCAST_PRE_TOKEN_BYTES
    )
    bucketed = short_pre_tokens.withColumn("magnitude", F.floor(F.log2("occurrences")))
    selected_magnitudes, cumulative_count = [], 0
    for magnitude, count in sorted(
        bucketed.groupBy("magnitude").count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count <= limit:
            selected_magnitudes.append(magnitude)
    frequent_pre_tokens = (
        bucketed.where(F.col("magnitude").isin(selected_magnitudes))
        .select("pre_token", "n_pieces")
        .toArrow()
    )
    return dict(
        zip(
            as_list(frequent_pre_tokens["pre_token"]),
            as_list(frequent_pre_tokens["n_pieces"]),
        )
    )


def _count_pre_token_frequencies(
    tokenizer: PreTokenizer, common: Broadcast, batch: pa.RecordBatch
) -> list:
    """Compute each document's token count from common pre-tokens and the frequency of each of its rare pre-tokens."""
    pre_tokens = tokenizer.split(batch["text"])
    vocabulary, vocab_indices = pre_tokens.distinct()
    n_pieces = np.fromiter(
        map(common.value.get, as_list(vocabulary), repeat(-1)),
        np.int64,
        len(vocabulary),
    )[vocab_indices]
    is_rare = n_pieces < 0
    pair_keys, frequencies = np.unique(
        pre_tokens.rows[is_rare] * len(vocabulary) + vocab_indices[is_rare],
        return_counts=True,
    )
    row_indices, rare_vocab_indices = np.divmod(pair_keys, max(len(vocabulary), 1))
    bounds = np.searchsorted(row_indices, np.arange(batch.num_rows + 1))
    return [
        batch["doc_id"],
        pc.binary_length(batch["text"]),
        sum_per_text(np.maximum(n_pieces, 0), pre_tokens.bounds),
        build_struct_lists(
            bounds, pre_token=vocabulary.take(rare_vocab_indices), frequency=frequencies
        ),
    ]
