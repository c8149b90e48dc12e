"""Packing of documents into training sequences with the sum-of-squares bin packing algorithm.

The algorithm (Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006) considers only the number of
partially filled bins at each fill level. It places each item so as to minimize the sum of the squares of those counts.
This keeps gaps of many sizes available, so that later items can fill them exactly.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import select_document_texts, map_batches, iter_slices
from tillbook.llm.pretokens import PreTokenizer
from tillbook.llm.text import as_list, flatten_bytes

TOKEN_ID_BYTES = 4
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
_SEQUENCES_PER_PARTITION = 1 << 32
_MAX_CACHED_PRE_TOKENS = 500_000
_MAX_CACHED_PRE_TOKEN_LENGTH = 64


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096
) -> DataFrame:
    """Tokenize the documents, append `end_id` to each, and pack them into sequences of at most `window` tokens.

    Returns one row per piece: `doc_id`, `start` and `length` within the document's `doc_tokens` ids, `sequence_id`,
    `offset` within that sequence, and `token_ids` as little-endian 32-bit integers. Only documents longer than a window
    are split, into full windows and a remainder. Sequence ids are unique but not consecutive.

    Each partition is packed independently, with no shuffle and only fill levels as packing state. Its documents are
    sorted deterministically, longest first, so a retried task produces the same rows.

    A null or empty text encodes to just `end_id`. Every row is packed, even if its id is null or duplicated. Texts of
    equal length are ordered by id, and ties between fill levels go to the fullest. Other columns are ignored, and empty
    input returns no rows.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    sorted_documents = (
        select_document_texts(documents)
        .sortWithinPartitions(F.octet_length("text").desc(), "doc_id", "text")
        .withColumn("partition", F.spark_partition_id())
    )
    return map_batches(
        sorted_documents,
        partial(_pack_partition, tokenizer_path, end_id, window),
        _PIECES_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 4096) -> DataFrame:
    """Return `n_tokens` and `token_ids` per `sequence_id`, padded to `window` unless the length is a power of two."""
    concat_sql = "aggregate(array_sort(collect_list(struct(offset, token_ids))), X'', (ids, x) -> concat(ids, x.token_ids))"
    sequences = pieces.groupBy("sequence_id").agg(
        F.expr("sum(length) AS n_tokens"), F.expr(f"{concat_sql} AS token_ids")
    )
    padded = F.rpad(
        "token_ids", window * TOKEN_ID_BYTES, F.lit(_serialize_token_ids([pad_id]))
    )
    return sequences.withColumn(
        "token_ids",
        F.when(F.bit_count("n_tokens") > 1, padded).otherwise(F.col("token_ids")),
    )


class SumOfSquaresPacker:
    """An online bin packer that assigns items to numbered bins of capacity `window` and never moves them."""

    def __init__(self, window: int):
        self._window = window
        self._counts = np.zeros(window + 1, np.int64)
        self._waiting: defaultdict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item of `size` and return its bin id and its offset within that bin."""
        level = self._best_level(size)
        if level:
            bin_id = self._waiting[level].pop()
            self._counts[level] -= 1
        else:
            bin_id = self._opened
            self._opened += 1
        if level + size < self._window:
            self._waiting[level + size].append(bin_id)
            self._counts[level + size] += 1
        return bin_id, level

    def _best_level(self, size: int) -> int:
        """Return the fill level at which placing the item minimizes the sum of squares. Ties go to the fullest.

        Incrementing a count n adds 2n + 1 to the sum, and decrementing it subtracts 2n - 1.
        """
        source_counts = self._counts[: self._window - size + 1]
        deltas = 2 * (self._counts[size:] - source_counts + 1)
        # Empty and full bins are not counted.
        deltas[0] -= 1
        deltas[-1] -= 1
        deltas[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(deltas) - 1 - int(deltas[::-1].argmin())


class _CachingEncoder:
    """Encodes texts using a bounded cache of token ids, keyed by pre-token."""

    def __init__(self, tokenizer_path: str):
        self._tokenizer = PreTokenizer(tokenizer_path)
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        pre_tokens = self._tokenizer.split(texts)
        vocab, indices = pre_tokens.distinct()
        data, bounds = flatten_bytes(
            pa.array(self._look_up(as_list(vocab)), pa.large_binary()).take(indices)
        )
        return [
            ids.tobytes() for ids in np.split(data, bounds[pre_tokens.bounds[1:-1]])
        ]

    def _look_up(self, pre_tokens: list[str]) -> list[bytes]:
        encoded = list(map(self._known.get, pre_tokens))
        cache_misses = [idx for idx, ids in enumerate(encoded) if ids is None]
        if len(self._known) + len(cache_misses) > _MAX_CACHED_PRE_TOKENS:
            self._known.clear()
        for idx, ids in zip(
            cache_misses,
            self._tokenizer.encode([pre_tokens[idx] for idx in cache_misses]),
        ):
            encoded[idx] = _serialize_token_ids(ids)
            if len(pre_tokens[idx]) <= _MAX_CACHED_PRE_TOKEN_LENGTH:
                self._known[pre_tokens[idx]] = encoded[idx]
        return encoded


def _pack_partition(
    tokenizer_path: str, end_id: int, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    encoder = _CachingEncoder(tokenizer_path)
    packer = SumOfSquaresPacker(window)
    end_bytes = _serialize_token_ids([end_id])
    for batch in iter_slices(batches):
        base_sequence_id = batch["partition"][0].as_py() * _SEQUENCES_PER_PARTITION
        pieces = []
        for doc_id, encoded_text in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            ids = encoded_text + end_bytes
            doc_tokens = len(ids) // TOKEN_ID_BYTES
            for start in range(0, doc_tokens, window):
                length = min(window, doc_tokens - start)
                bin_id, offset = packer.place(length)
                piece_token_ids = ids[
                    start * TOKEN_ID_BYTES : (start + length) * TOKEN_ID_BYTES
                ]
                pieces.append(
                    (
                        doc_id,
                        start,
                        length,
                        doc_tokens,
                        base_sequence_id + bin_id,
                        offset,
                        piece_token_ids,
                    )
                )
        yield [list(column) for column in zip(*pieces)]


def _serialize_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
