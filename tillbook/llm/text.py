"""Vectorized character and word operations on batches of texts.

The items of all texts are concatenated into one flat array. `bounds` holds the offsets, with one more entry than there
are texts: the items of text i are the slice `bounds[i]:bounds[i + 1]`.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2 ** 64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Unicode character name prefixes for scripts written without spaces between words.
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR")
_SEPARATOR, _WORD_PART, _WHOLE_WORD = 1, 2, 3


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the text that each item belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values of each text."""
    return np.diff(lengths_to_bounds(values)[bounds])


def as_list(strings: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and their bounds."""
    large_binary = strings.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def build_struct_lists(bounds: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build one list of structs per text from flat field arrays."""
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


class CharacterClasses:
    """Maps code points to classes numbered from 1, caching the result of `classify` for each character."""

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify

    @cached_property
    def _table(self) -> np.ndarray:
        return np.zeros(0x110000, np.uint8)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._table.take(code_points)
        if classes.all():
            return classes
        for code_point in np.unique(code_points[classes == 0]):
            self._table[code_point] = self._classify(chr(code_point))
        return self._table.take(code_points)

    def __reduce__(self) -> tuple:
        return type(self), (self._classify,)


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts, flattened in order."""

    strings: pa.Array
    bounds: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> Tokens:
        return cls(
            lists.flatten(), lengths_to_bounds(pc.list_value_length(lists).to_numpy())
        )

    def where(self, mask: pa.Array) -> Tokens:
        return Tokens(
            self.strings.filter(mask),
            lengths_to_bounds(mask.to_numpy(zero_copy_only=False))[self.bounds],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        return bounds_to_row_indices(self.bounds)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based index of each token within its text."""
        return np.arange(len(self.strings)) - self.bounds[self.rows]

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the tokens, returning the distinct strings and each token's index into them."""
        encoded = self.strings.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def padded_hashes(self, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Return an array of nonzero token hashes with `padding` zeros around each text, and each token's index in it."""
        vocabulary, vocab_indices = self.distinct()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_list(vocabulary.cast(pa.binary()))),
            np.uint64,
            len(vocabulary),
        )
        padded_indices = np.arange(len(vocab_indices)) + padding * (self.rows + 1)
        padded = np.zeros(len(vocab_indices) + padding * len(self.bounds), np.uint64)
        padded[padded_indices] = np.maximum(hashes, 1)[vocab_indices]
        return padded, padded_indices


class Characters:
    """The Unicode code points of a batch of texts."""

    def __init__(self, texts: pa.Array):
        self._data, byte_bounds = flatten_bytes(texts)
        self._places = np.flatnonzero(np.append((self._data & 0xC0) != 0x80, True))
        self.codes = np.frombuffer(str(self._data, "utf-8").encode("utf-32-le"), "<u4")
        self.bounds = np.searchsorted(self._places, byte_bounds)

    def text_starts(self) -> np.ndarray:
        """Return a mask of text boundaries, with one entry per character plus one for the end."""
        is_boundary = np.zeros(len(self.codes) + 1, bool)
        is_boundary[self.bounds] = True
        return is_boundary

    def runs(
        self, run_mask: np.ndarray, standalone_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each `run_mask` run within a text and each `standalone_mask` character."""
        is_boundary = self.text_starts()
        is_boundary[1:-1] |= ~(run_mask[1:] & run_mask[:-1])
        token_mask = run_mask | standalone_mask
        return (
            np.flatnonzero(token_mask & is_boundary[:-1]),
            np.flatnonzero(token_mask & is_boundary[1:]) + 1,
        )

    def tokens(self, starts: np.ndarray, ends: np.ndarray) -> Tokens:
        """Extract one token per character range. The ranges must be sorted, non-overlapping and non-empty."""
        offsets = np.append(
            self._places[np.column_stack([starts, ends]).ravel()], len(self._data)
        )
        with_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self._data)
        )
        strings = with_gaps.take(np.arange(0, len(with_gaps), 2)).cast(pa.string())
        return Tokens(strings, np.searchsorted(starts, self.bounds))


def split_on_whitespace(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace into non-empty tokens, without normalizing them."""
    tokens = Tokens.from_lists(pc.ascii_split_whitespace(texts))
    return tokens.where(pc.not_equal(tokens.strings, ""))


def _classify_word_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return _SEPARATOR
    return (
        _WHOLE_WORD
        if unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
        else _WORD_PART
    )


_WORD_CLASSES = CharacterClasses(_classify_word_character)


def plain_words(texts: pa.Array) -> tuple[Tokens, np.ndarray]:
    """Return the lowercased alphanumeric words and each word's start offset within its text, in code points.

    In scripts written without spaces, each letter is treated as a word.
    """
    characters = Characters(pc.utf8_lower(texts))
    classes = _WORD_CLASSES(characters.codes)
    starts, ends = characters.runs(classes == _WORD_PART, classes == _WHOLE_WORD)
    words = characters.tokens(starts, ends)
    return words, starts - characters.bounds[words.rows]


def hash_windows(
    hashes: np.ndarray, offsets: Sequence[int], salt: int = 0
) -> np.ndarray:
    """Hash each complete sliding window by combining the hashes at `offsets`, which must be ascending."""
    n_windows = len(hashes) - offsets[-1]
    combined = np.full(n_windows, salt, np.uint64)
    for offset in offsets:
        combined += hashes[offset : offset + n_windows]
        combined *= HASH_MULTIPLIER
    return combined ^ (combined >> 32)
