"""Suffix arrays and common prefixes of one array of symbols, for use inside a task."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_EMPTY_SLOT = -1
_BLOCK_BITS = 15
_BLOCK_SIZE = 1 << _BLOCK_BITS
_MAX_COMPARISON_WIDTH = 1024
_COMPARISON_BATCH_SYMBOLS = 1 << 22


def build_suffix_array_sais(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order, in linear time. Symbols are small numbers from 0.

    This is SA-IS (Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting", 2009).
    """
    return _sort_suffixes(np.append(symbols.astype(np.int32) + 1, np.int32(0)))[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """The suffix array of a text whose last symbol is its only 0."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    smaller = _classify(text)
    is_leftmost = np.append(False, smaller[1:] & ~smaller[:-1])
    leftmost = np.flatnonzero(is_leftmost)

    # Inducing from the leftmost smaller suffixes in any order sorts the substrings between them.
    order = _induced_sort(text, smaller, leftmost)
    ordered = order[is_leftmost[order]]
    names = _rank_lms_substrings(text, leftmost, ordered)
    if names.max() + 1 < len(names):
        ordered = leftmost[_sort_suffixes(names)]
    return _induced_sort(text, smaller, ordered)


def _classify(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next. The first change of symbol decides."""
    changes = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[changes] < text[changes + 1], np.diff(changes, prepend=-1)), True
    )


def _rank_lms_substrings(
    text: np.ndarray, leftmost: np.ndarray, ordered: np.ndarray
) -> np.ndarray:
    """In text order, the rank of each substring from one leftmost smaller suffix to the next. Equals share a rank."""
    by_start = np.zeros(len(text), np.int32)
    by_start[leftmost] = np.diff(leftmost, append=leftmost[-1]) + 1
    lengths = by_start[ordered]
    limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
    differs = (
        _compute_lcp_lengths(text, ordered[1:], ordered[:-1], limits) < lengths[1:]
    )
    by_start[ordered] = np.append(0, np.cumsum(differs))
    return by_start[leftmost]


def _induced_sort(
    text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Place the seeds, then the larger suffixes from left to right, then the smaller ones from right to left.

    Each symbol's bucket holds its larger suffixes first. Slots that a pass skips hold 0, which induces nothing.
    """
    sizes = np.bincount(2 * text + smaller, minlength=2 * (int(text.max()) + 1))
    ends = np.cumsum(sizes)
    starts = ends - sizes
    holds_smaller = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)

    order = np.where(holds_smaller, 0, _EMPTY_SLOT)
    seed_heads = starts[1::2].copy()
    for at in range(0, len(seeds), _BLOCK_SIZE):
        block = seeds[at : at + _BLOCK_SIZE]
        _append_to_buckets(order, seed_heads, block, text[block])
    _run_induction_pass(order, starts[::2].copy(), np.where(smaller, _EMPTY_SLOT, text))
    order[1:][holds_smaller[1:]] = _EMPTY_SLOT
    _run_induction_pass(
        order[::-1], len(text) - ends[1::2], np.where(smaller, text, _EMPTY_SLOT)
    )
    return order


def _run_induction_pass(
    order: np.ndarray, heads: np.ndarray, buckets: np.ndarray
) -> None:
    """For each suffix in `order`, append the suffix before it to its bucket, if it has one in this pass.

    The slots up to the next empty one cannot change any more, so they are handled as one block.
    """
    bucket_before = np.append(np.int32(_EMPTY_SLOT), buckets[:-1])
    at, reach = 0, _BLOCK_SIZE
    while at < len(order):
        ahead = order[at : at + reach]
        block = ahead[: (ahead == _EMPTY_SLOT).argmax() or None]
        symbols = bucket_before[block]
        wanted = np.flatnonzero(symbols != _EMPTY_SLOT)
        _append_to_buckets(order, heads, block[wanted] - 1, symbols[wanted])
        at = at + len(block)
        reach = min(4 * len(block) + 256, _BLOCK_SIZE)


def _append_to_buckets(
    order: np.ndarray, heads: np.ndarray, suffixes: np.ndarray, symbols: np.ndarray
) -> None:
    """Put at most one block of suffixes in the next free slots of their buckets, keeping their order."""
    turns = np.arange(len(symbols))
    keys = np.sort(symbols.astype(np.int64) << _BLOCK_BITS | turns)
    symbols = keys >> _BLOCK_BITS
    firsts = turns.copy()
    firsts[1:] *= symbols[1:] != symbols[:-1]
    slots = heads[symbols] + turns - np.maximum.accumulate(firsts)
    order[slots] = suffixes[keys & (_BLOCK_SIZE - 1)]
    heads[symbols] = slots + 1


def build_suffix_array_doubling(symbols: np.ndarray) -> np.ndarray:
    """The suffix array by prefix doubling, for a text whose last symbol occurs nowhere else.

    Only suffixes that are still tied are sorted again, which suits large alphabets such as words.
    """
    slots = np.arange(len(symbols))
    order, ranks = slots.copy(), np.zeros_like(slots)
    keys, depth = symbols, 1
    while len(slots):
        by_key = np.argsort(keys)
        keys = keys[by_key]
        suffixes = order[slots][by_key]
        fresh = np.append(True, keys[1:] != keys[:-1])
        order[slots] = suffixes
        ranks[suffixes] = np.maximum.accumulate(slots * fresh)
        tied = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[suffixes] * len(symbols) + ranks[suffixes + depth]
        depth *= 2
    return order


def compute_permuted_lcp(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """In text order, how many symbols each suffix shares with the one before it in the suffix array `order`.

    Only irreducible values need comparing; each of the others is its left neighbour's less one (Kärkkäinen, Manzini
    and Puglisi, "Permuted longest-common-prefix array", 2009).
    """
    size = len(symbols)
    if not size:
        return np.zeros(0, np.int64)
    neighbours = np.full(size, size)
    neighbours[order[1:]] = order[:-1]
    reducible = (neighbours[1:] == neighbours[:-1] + 1) & (
        symbols[:-1] == symbols.take(neighbours[:-1], mode="clip")
    )
    starts = np.flatnonzero(np.append(True, ~reducible))
    partners = neighbours[starts]
    ends = np.zeros(size, np.int64)
    ends[starts] = starts + _compute_lcp_lengths(
        symbols, starts, partners, size - np.maximum(starts, partners)
    )
    return np.maximum.accumulate(ends) - np.arange(size)


def _compute_lcp_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """How far the text reads the same from each left and right position, up to that pair's limit."""
    padded = np.pad(text, (0, _MAX_COMPARISON_WIDTH))
    lengths = np.zeros(len(left), np.int64)
    for first in range(0, len(left), _BLOCK_SIZE):
        active = first + np.flatnonzero(limits[first : first + _BLOCK_SIZE])
        done = 0
        width = 8
        while len(active):
            stretches = sliding_window_view(padded, width)
            differs = stretches[left[active] + done] != stretches[right[active] + done]
            steps = differs.argmax(axis=1)
            same = (steps == 0) & ~differs[:, 0]
            lengths[active] = done + steps + width * same
            done += width
            active = active[same & (limits[active] > done)]
            width = min(
                2 * done,
                _MAX_COMPARISON_WIDTH,
                _COMPARISON_BATCH_SYMBOLS // max(len(active), 1),
            )
    return np.minimum(lengths, limits)
