"""A small synthetic training set for the PII tagger, for use when no better labelled data is available.

All names, addresses, numbers and credentials are randomly generated. None is real.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Value templates for each PII kind. Placeholders: 9 is a digit, W a capitalised word, % an uppercase letter,
# & an uppercase letter or digit, * a hexadecimal digit and ? any letter or digit.
_VALUE_TEMPLATES = {
    "name": ["W", "W W", "W W", "W W", "W %. W", "W W-W"],
    "address": [
        *(
            f"{number} W {street_type}"
            for number in ("9", "99", "999", "9999")
            for street_type in ("Street", "Road", "Avenue", "Lane")
        ),
        *(f"999 W W {street_type}" for street_type in ("Street", "Drive", "Boulevard")),
        "99 rue W",
        "Calle W 99",
    ],
    "local_phone": [
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "099 9999 9999",
        "09 99 99 99 99",
    ],
    "id_number": ["999-99-9999", "999-99-9999", "%99999999", "%%9999999"],
    "secret": [
        *("*" * size for size in (12, 16, 18, 24, 32, 40)),
        *("?" * size for size in (10, 14, 24, 36)),
    ],
    "access_key": ["%%%%" + "&" * 16],
}

# Surrounding context for each PII kind; {} marks the value.
_CONTEXT_TEMPLATES = {
    "name": [
        *(
            "Mr. {}",
            "Mrs. {}",
            "Ms. {}",
            "Dr. {}",
            "Prof. {}",
            "Mr {}",
            "Herr {}",
            "Frau {}",
            "Madame {}",
            "Señor {}",
        ),
        *(
            "my name is {}",
            "My name is {}",
            "Name: {}",
            "signed by {}",
            "Regards, {}",
            "please contact {}",
        ),
    ],
    "address": ["{}", "lives at {}", "Address: {}", "ship to {}"],
    "local_phone": ["{}", "call {}", "Phone: {}", "Tel. {}", "reach me at {}"],
    "id_number": [
        "SSN {}",
        "SSN: {}",
        "social security number {}",
        "passport {}",
        "passport number: {}",
    ],
    "secret": [
        f"{name}{assignment}"
        for name in ("password", "token", "secret", "api_key", "PASSWORD", "passwd")
        for assignment in ("={}", " = {}", ' = "{}"', ": {}", "='{}'")
    ],
    "access_key": ["{}", "key {}"],
}

# Hard negatives: values that resemble these kinds but should not be tagged, or that the fixed patterns handle.
_HARD_NEGATIVE_TEMPLATES = [
    *(
        "9999-99-99",
        "99.99.9999",
        "99/99/9999",
        "99:99:99",
        "9999-9999",
        "9999",
        "99",
        "999",
        "9,999.99",
        "$99.99",
    ),
    *(
        "version 9.9",
        "Version 9.9.9",
        "order 999999",
        "page 999",
        "ISBN 999-9-99-999999-9",
        "room %99",
        "99 W",
    ),
    *(
        "W W",
        "W W W W",
        "the W W W",
        "%%% W W W",
        "%% %%-%% 9.9",
        "W: W",
        "by W W",
        "%%%%%%",
        "%" * 12,
        "%" * 17,
    ),
    *(
        "commit " + "*" * 40,
        "id=9999",
        "size = 99",
        'title = "W"',
        "https://example.org/W/9999?page=9",
    ),
    *(
        "the password is",
        "a token of",
        "the secret of",
        "the name of",
        "my name is not",
        "a key",
        "on the street",
    ),
    *(
        "999.99.9.999",
        "99.999.999.99",
        "999.999.999.999",
        "999.999.99.999",
        "9.99.999.9",
        "W " * 80,
        "99 " * 20,
    ),
    *("9" * 16, "9999 9999 9999 9999", "9999-9999-9999-9999", "W.99@mail9.example.com"),
]

_PLACEHOLDER_ALPHABETS = {
    "9": string.digits,
    "%": string.ascii_uppercase,
    "&": string.ascii_uppercase + string.digits,
    "*": string.digits + "abcdef",
    "?": string.ascii_letters + string.digits,
}
_STOP_WORDS = ("the", "of", "and", "to", "is", "at", "by", "in", "on", "a", "me", "my")
_SEPARATOR_WEIGHTS = {" ": 40, ", ": 4, ". ": 4, " | ": 1, ": ": 1, " - ": 1, " # ": 1}


def generate_labelled_spans(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate synthetic `text` rows with labelled `spans`. About half contain PII; the rest are hard negatives."""
    rng = random.Random(seed)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_example(rng) for _ in range(count)], schema)
    )


def _generate_example(rng: random.Random) -> dict:
    before = _random_filler(rng)
    separator = rng.choice([" ", " ", " ", ", ", ". ", _random_punctuation(rng)])
    after = _random_filler(rng)
    hard_negative = _fill_template(rng, rng.choice(_HARD_NEGATIVE_TEMPLATES))
    if rng.random() < 0.5:
        return {"text": before + hard_negative + separator + after, "spans": []}
    kind = rng.choice(["name", "secret", *_VALUE_TEMPLATES])
    value = _fill_template(rng, rng.choice(_VALUE_TEMPLATES[kind]))
    prefix, suffix = rng.choice(_CONTEXT_TEMPLATES[kind]).split("{}")
    after = f"{hard_negative} {after}" if rng.random() < 0.2 else after
    # The end of a name would be ambiguous if a capitalised word followed it directly.
    after = after.lower() if kind == "name" and separator == " " else after
    start = len(before + prefix)
    span = {"kind": kind, "start": start, "end": start + len(value)}
    return {
        "text": before + prefix + value + suffix + separator + after,
        "spans": [span],
    }


def _fill_template(rng: random.Random, template: str) -> str:
    def replace_placeholder(match: re.Match) -> str:
        return (
            _random_word(rng, 3, 10).capitalize()
            if match[0] == "W"
            else rng.choice(_PLACEHOLDER_ALPHABETS[match[0]])
        )

    return re.sub(r"[W9%&*?]", replace_placeholder, template)


def _random_word(rng: random.Random, min_length: int, max_length: int) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase, k=rng.randint(min_length, max_length))
    )


def _random_filler(rng: random.Random) -> str:
    """Generate words, each followed by a separator: mostly prose, sometimes a long title, all caps or spam."""
    apply_case, word_limit = rng.choices(
        [(str, 10), (str.capitalize, 40), (str.upper, 15)], [12, 1, 1]
    )[0]
    use_punctuation = rng.random() < 0.08
    text, separator = "", rng.choice([" ", ". "])
    for _ in range(rng.randrange(word_limit)):
        candidates = [
            rng.choice(_STOP_WORDS),
            _random_word(rng, 1, 10),
            _random_word(rng, 11, 34),
        ]
        word = rng.choices(candidates, [6, 13, 1])[0]
        word = word.capitalize() if separator == ". " else word
        separator = (
            _random_punctuation(rng)
            if use_punctuation
            else rng.choices(
                list(_SEPARATOR_WEIGHTS), list(_SEPARATOR_WEIGHTS.values())
            )[0]
        )
        text += apply_case(word) + separator
    return text


def _random_punctuation(rng: random.Random) -> str:
    return rng.choice(string.punctuation) * rng.randint(1, 3) + " "
