"""Test CSV line parsing against a character-by-character reference parser."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest

from tests.awkward import random_header, random_line
from tillbook.functions.fields import NULL_TOKENS
from tillbook.operators.lines import build_file_layout, parse_lines
from tillbook.schemas import AMOUNT_TYPE, FEEDS, ORDERS, RESEARCH


def parse(spark, feed, lines):
    """Run `parse_lines` on (header, line) pairs and return the rows in input order."""
    lines_df = spark.createDataFrame(lines, "header string, line_text string")
    return parse_lines(
        lines_df.withColumn("layout", build_file_layout("header", feed)), feed
    ).collect()


def reference_split_fields(line):
    """Split a CSV line into fields, or return None if its quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "wrapped":
            fields.append("")
            state = "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "wrapped" else "wrapped"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "wrapped" if state == "wrapped" else "bare"
    return None if state == "wrapped" else fields


def reference_parse_value(text, data_type):
    if text in NULL_TOKENS:
        return None
    if data_type == "string":
        return text
    if (
        data_type == "bigint"
        and re.fullmatch(r"-?[0-9]+(\.0)?", text)
        and -(2**63) <= Decimal(text) < 2**63
    ):
        return int(Decimal(text))
    if data_type == AMOUNT_TYPE and re.fullmatch(r"-?[0-9]{1,12}(\.[0-9]{1,2})?", text):
        return Decimal(text)
    if data_type in ("date", "timestamp_ntz") and re.fullmatch(
        r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text, re.ASCII
    ):
        timestamp = datetime(*map(int, re.findall(r"\d+", text)))
        return timestamp.date() if data_type == "date" else timestamp
    raise ValueError(text)


def reference_parse_line(feed, header, line):
    """Return the expected `parse_lines` columns: error details for a malformed line, otherwise all parsed values."""
    fields = reference_split_fields(line)
    if fields is None or len(fields) != len(header):
        return {"reason": "layout", "bad_column": None}
    values = dict.fromkeys(["reason", "bad_column", *feed.data_columns])
    for name, text in zip(header, fields):
        try:
            values |= (
                {}
                if name == "id"
                else {name: reference_parse_value(text, feed.types[name])}
            )
        except ValueError:
            return {"reason": "value", "bad_column": name}
    return values


def assert_matches_reference_parser(spark, feed, lines):
    for row in parse(spark, feed, lines):
        expected = reference_parse_line(feed, row.header.split(","), row.line_text)
        assert {name: row[name] for name in expected} == expected, row.line_text


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_random_layouts_match_reference_parser(spark, feed):
    rng = Random(feed.name)
    headers = [random_header(rng, feed) for _ in range(1500)]
    lines = [
        (",".join(header), random_line(rng, feed, header, date(2025, 1, 5)))
        for header in headers
    ]
    assert_matches_reference_parser(spark, feed, lines)


def test_random_quotes_and_commas_match_reference_parser(spark):
    rng = Random(0)
    lines = {
        "".join(rng.choices('"""",,,a \\\0\u2028\U0001d400', k=rng.randrange(12)))
        for _ in range(20_000)
    }
    headers = ["uniq_id", "uniq_id,status", "status,id,uniq_id"]
    assert_matches_reference_parser(
        spark, ORDERS, [(header, line) for line in sorted(lines) for header in headers]
    )


def test_boundary_values_match_reference_parser(spark):
    raw_values = [
        *(str(2**63 + offset) for offset in (-1, 0)),
        *(f"{-(2**63) - offset}.0" for offset in (0, 1)),
        *(
            "0" * 40 + "7",
            "-0",
            "+1",
            "1.",
            ".5",
            "1.00",
            "1.000",
            "1 ",
            "1\u2028",
            "--1",
            "Infinity",
        ),
        *("999999999999.99", "1000000000000", "-0.01"),
        *(
            "2024-02-29",
            "2023-02-29",
            "0000-01-01",
            "0001-01-01",
            "1582-10-10",
            "2025-1-5",
            "2025-01-05T10:00:00",
        ),
        *(
            "2025-01-05 23:59:60",
            "2025-01-05 10:00",
            "2025-01-05 10:00:00Z",
            "2011-12-30 12:00:00",
        ),
    ]
    for feed, columns in {
        ORDERS: ["quantity", "payment_amount", "date_time"],
        RESEARCH: ["date_id"],
    }.items():
        assert_matches_reference_parser(
            spark, feed, [(column, value) for column in columns for value in raw_values]
        )


def test_long_fields_are_not_truncated(spark):
    name = 'x "y", ' * 100_000
    (row,) = parse(
        spark, ORDERS, [("item_name,quantity", '"' + name.replace('"', '""') + '",2')]
    )
    assert (row.item_name, row.quantity, row.reason) == (name, 2, None)
