"""Word shingling and exact Jaccard similarity verification for document pairs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.llm.batches import checkpoint, map_slices
from tillbook.llm.text import as_list, split_on_whitespace, hash_windows


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their shingle sets is at least `percent` percent.

    A shingle is `words` consecutive words, split on ASCII whitespace after ASCII lowercasing. A shorter text forms a
    single shingle. A text without words has no shingles and never matches.
    """

    percent: int = 80
    words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs a word"
            )

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = split_on_whitespace(pc.ascii_lower(texts))
        word_hashes, padded_positions = words.padded_hashes(self.words)
        shingle_starts = np.flatnonzero(
            words.positions <= np.maximum(words.counts - self.words, 0)[words.rows]
        )
        shingle_hashes = hash_windows(word_hashes, range(self.words))[
            padded_positions[shingle_starts]
        ]
        sorted_hashes = map(
            np.sort,
            np.split(
                shingle_hashes, np.searchsorted(shingle_starts, words.bounds[1:-1])
            ),
        )
        return [
            np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
            for hashes in sorted_hashes
        ]

    def exact_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )


def verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the (`source`, `target`) pairs whose exact, unhashed shingle sets meet the Jaccard threshold."""

    def verify_batch(batch: pa.RecordBatch) -> list:
        match_mask = []
        cached_text = None
        target_shingles = set()
        for source_text, target_text in zip(
            as_list(batch["source_text"]), as_list(batch["target_text"])
        ):
            if target_text != cached_text:
                cached_text = target_text
                target_shingles = similarity.exact_set(target_text)
            source_shingles = similarity.exact_set(source_text)
            n_shared = len(source_shingles & target_shingles)
            match_mask.append(
                n_shared > 0
                and 100 * n_shared
                >= similarity.percent
                * (len(source_shingles) + len(target_shingles) - n_shared)
            )
        return batch.select(["source", "target"]).filter(match_mask).columns

    binary_texts = texts.selectExpr("doc_id", "CAST(text AS binary)")
    pairs_with_text = (
        pairs.select("source", "target")
        .join(binary_texts.toDF("source", "source_text"), "source")
        .join(binary_texts.toDF("target", "target_text"), "target")
    )
    return checkpoint(
        map_slices(pairs_with_text, verify_batch, "source long, target long")
    )
