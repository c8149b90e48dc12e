"""Personal data (PII) detection and redaction: four kinds by pattern matching, and others with a trained tagger."""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    select_document_texts,
    map_slices,
    make_text_udf,
    sanitize_text,
)
from tillbook.llm.tagger import Span, Tagger
from tillbook.llm.text import as_list

PATTERN_KINDS = ("email", "ip", "card", "phone")

# Emails are matched backwards from the @, and IP addresses only from the first digit of a number. Attempting a match at
# every position would take quadratic time on a long run of letters or digits.
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPANS_SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's `doc_id` and `spans` (`kind`, `start`, `end`), with code point offsets, ordered by start.

    Emails, IP addresses, card numbers that pass the Luhn check and international phone numbers are always reported,
    in that order when start offsets tie. Tagger spans are added unless contained in one of those pattern matches.

    Null and empty texts have no spans. Rows are processed independently, even if their ids are null or duplicated.
    Long texts are searched in full, other columns are ignored, and empty input returns no rows.
    """
    return map_slices(
        select_document_texts(documents),
        lambda batch: [batch["doc_id"], _detect_spans(tagger, batch["text"])],
        _SPANS_SCHEMA,
    )


def redact_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's kind. Null text stays null. All rows and columns are preserved.
    """

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_spans, as_list(texts), _detect_spans(tagger, texts)),
            pa.string(),
        )

    return documents.withColumn(
        "text",
        F.when(F.isnotnull("text"), make_text_udf(redact, "string")(sanitize_text())),
    )


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind. Invalid matches are dropped, not shortened."""
    min_start = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        min_start = max(min_start, text.rfind("@", min_start, match.start()) + 1)
        start = min_start + len(
            text[min_start : match.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < match.start():
            min_start = match.end()
            yield Span("email", start, min_start)
    for match in _IP_PATTERN.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD_PATTERN.finditer(text):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield Span("card", *match.span())
    for match in _PHONE_PATTERN.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _detect_spans(tagger: Tagger, texts: pa.Array) -> list[list[Span]]:
    spans = tagger.tag(texts)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist():
        pattern_spans = sorted(
            find_pattern_spans(texts[row].as_py()), key=lambda span: span.start
        )
        starts, max_ends = [span.start for span in pattern_spans], [
            0,
            *accumulate((span.end for span in pattern_spans), max),
        ]
        tagger_spans = [
            span
            for span in spans[row]
            if span.end > max_ends[bisect_right(starts, span.start)]
        ]
        spans[row] = sorted(pattern_spans + tagger_spans, key=lambda span: span.start)
    return spans


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
