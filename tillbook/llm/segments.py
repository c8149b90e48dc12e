"""Find all maximal scoring subsequences with the Ruzzo-Tompa algorithm.

See Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring subsequences", 1999.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    end: int
    score: float


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal scoring segments in linear time.

    A segment is maximal if it scores higher than all its proper subsegments and no longer such segment contains it.
    """
    prefix_sums = np.cumsum(scores)
    positive_indices = np.flatnonzero(scores > 0)
    # Each candidate stores the prefix sums before and after it, and the nearest earlier one with a lower start sum.
    starts, ends, start_sums, end_sums, predecessors = stack = [], [], [], [], []
    for index, end_sum, score in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        scores[positive_indices].tolist(),
    ):
        start, start_sum, predecessor = index, end_sum - score, len(starts) - 1
        while predecessor >= 0 and not (
            start_sums[predecessor] < start_sum and end_sums[predecessor] >= end_sum
        ):
            candidate = predecessor
            predecessor = predecessors[predecessor]
            if start_sums[candidate] < start_sum:
                start, start_sum = starts[candidate], start_sums[candidate]
                for column in stack:
                    del column[candidate:]
        for column, value in zip(
            stack, (start, index + 1, start_sum, end_sum, predecessor)
        ):
            column.append(value)
    return [
        Segment(start, end, end_sum - start_sum)
        for start, end, start_sum, end_sum in zip(starts, ends, start_sums, end_sums)
    ]
