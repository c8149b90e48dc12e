"""Pre-tokenization: splitting texts into the substrings that a tokenizer encodes independently.

A corpus has far fewer distinct pre-tokens than total words, so encoding each one once saves most of the work.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillbook.llm.text import CharacterClasses, Characters, Tokens

_LETTER, _NUMBER, _SPACE, _SYMBOL = 1, 2, 3, 4
_WORDS_PER_CALL = 500
_PLAIN_WORD_PATTERN = re.compile(" ?[a-z]+")

# Suffixes that byte-level tokenizers split off after an apostrophe, and the character they use to represent a space.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_BYTE_LEVEL_SPACE = "\N{LATIN CAPITAL LETTER G WITH DOT ABOVE}"

# Configuration of word-level tokenizers that lowercase text and drop whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


class PreTokenizer:
    """Wraps a lazily loaded `tokenizers` file, which must be readable from every executor.

    Encoding a text's pre-tokens individually produces the same ids as encoding the whole text with the library, with no
    special tokens added, no truncation and no padding.
    """

    def __init__(self, path: str):
        self._path = path

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self._path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _special_strings(self) -> list[str]:
        added_tokens = self._library.get_added_tokens_decoder().values()
        return sorted((token.content for token in added_tokens), key=len, reverse=True)

    @cached_property
    def _rule(self) -> Callable[[pa.Array], Tokens] | None:
        """The split function for this tokenizer, or None if its configuration is not recognized."""
        for token in self._library.get_added_tokens_decoder().values():
            is_context_sensitive = (
                token.lstrip or token.rstrip or token.single_word or token.normalized
            )
            if is_context_sensitive or re.search(r"[\s.,]", token.content):
                return None
        stages = (self._library.normalizer, self._library.pre_tokenizer)
        normalizer, pre_tokenizer = (
            {} if stage is None else json.loads(stage.__getstate__())
            for stage in stages
        )
        if not normalizer and pre_tokenizer == _BYTE_LEVEL_CONFIG:
            return self._split_byte_level
        if (
            normalizer.get("normalizers") == _WORD_NORMALIZERS
            and pre_tokenizer.get("pretokenizers") == _WORD_PRE_TOKENIZERS
        ):
            return _split_words
        return None

    def split(self, texts: pa.Array) -> Tokens:
        """Split texts into pre-tokens. For an unrecognized tokenizer, each text is a single pre-token."""
        return (
            self._rule(texts)
            if self._rule
            else Tokens(texts, np.arange(len(texts) + 1))
        )

    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        """Return each pre-token's ids. Lowercase ASCII words need no normalization, so they go straight to the model."""
        ids: list[list[int]] = [[] for _ in pre_tokens]
        model, slow_path_indices = self._library.model, []
        for idx, pre_token in enumerate(pre_tokens):
            if self._rule and _PLAIN_WORD_PATTERN.fullmatch(pre_token):
                ids[idx] = [
                    token.id
                    for token in model.tokenize(
                        pre_token.replace(" ", _BYTE_LEVEL_SPACE)
                    )
                ]
            else:
                slow_path_indices.append(idx)
        for batch_indices in batched(slow_path_indices, _WORDS_PER_CALL):
            words = [pre_tokens[idx] for idx in batch_indices]
            encoding = self._library.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            for word_id, token_id in zip(encoding.word_ids, encoding.ids):
                ids[batch_indices[word_id]].append(token_id)
        return ids

    @cached_property
    def _classes(self) -> CharacterClasses:
        """Character classes according to `tokenizers`, whose Unicode version may differ from Python's."""

        def classify(character: str) -> int:
            for probe, char_class in (("a", _LETTER), ("0", _NUMBER), ("!", _SYMBOL)):
                if (
                    len(self._library.pre_tokenizer.pre_tokenize_str(probe + character))
                    == 1
                ):
                    return char_class
            return _SPACE

        return CharacterClasses(classify)

    def _split_byte_level(self, texts: pa.Array) -> Tokens:
        """Split texts using the byte-level pre-tokenization rules.

        Each pre-token is a run of letters, numbers or symbols with an optional leading space, a run of other
        whitespace, a contraction or a special token.
        """
        characters = Characters(texts)
        codes = characters.codes
        hard_boundaries = characters.text_starts()
        special_spans = self._special_spans(texts, characters.bounds)
        hard_boundaries[special_spans] = True

        classes = self._classes(codes)
        last_spaces = np.flatnonzero(
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~hard_boundaries[1:-1]
        )
        boundaries = hard_boundaries.copy()
        boundaries[1:-1] |= classes[1:] != classes[:-1]
        boundaries[last_spaces] = True
        boundaries[last_spaces[codes[last_spaces] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero(boundaries[:-1] & (codes == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~hard_boundaries[matches + offset]]
                matches = matches[codes[matches + offset] == ord(letter)]
            boundaries[matches + 1] = False
            boundaries[matches + 1 + len(suffix)] = True

        for start, end in special_spans:
            boundaries[start + 1 : end] = False
        split_offsets = np.flatnonzero(boundaries)
        return characters.tokens(split_offsets[:-1], split_offsets[1:])

    def _special_spans(self, texts: pa.Array, bounds: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of special tokens, which the library extracts before splitting the rest."""
        spans = []
        if self._special_strings:
            pattern = "|".join(map(re.escape, self._special_strings))
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                spans += [
                    bounds[row] + match.span()
                    for match in re.finditer(pattern, texts[row].as_py())
                ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _split_words(texts: pa.Array) -> Tokens:
    """Split on ASCII whitespace, and between a lowercase ASCII letter and a following period or comma."""
    characters = Characters(texts)
    codes = characters.codes
    non_space = (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
    is_lowercase = (codes >= ord("a")) & (codes <= ord("z"))
    is_punctuation = (codes == ord(".")) | (codes == ord(","))
    boundaries = characters.text_starts()
    boundaries[1:-1] |= (non_space[1:] != non_space[:-1]) | (
        is_lowercase[:-1] & is_punctuation[1:]
    )
    return characters.tokens(
        np.flatnonzero(non_space & boundaries[:-1]),
        np.flatnonzero(non_space & boundaries[1:]) + 1,
    )
