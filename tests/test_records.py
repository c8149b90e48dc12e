"""Test assembling multiline CSV records from files that span many splits, blocks and tasks."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date

import pytest

from tests.building import deliver
from tillbook.operators import partitions
from tillbook.operators.records import MAX_RECORD_LINES, assemble_multiline_records
from tillbook.schemas import ORDERS
from tillbook.sources.landing import INCREMENT

MONDAY = date(2025, 1, 6)
HEADER = "quantity,item_name"


def read_records(landing, lines):
    deliver(landing, ORDERS, MONDAY, HEADER, *lines)
    return assemble_multiline_records(
        landing.read_lines([landing.find(ORDERS, INCREMENT, MONDAY)], "\n")
    )


def get_lines_in_file_order(records):
    return [
        record.line_text
        for record in sorted(records, key=lambda record: record.position)
    ]


@pytest.mark.parametrize("split_bytes", ["50k", "128m"])
def test_record_assembly_bounds_partition_size_for_large_file(
    landing, configure, monkeypatch, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    monkeypatch.setattr(partitions, "TASK_BYTES", 256 << 10)
    item_names = [
        "tea",
        '"green\n""tea"""',
        'a stray " quote',
        '"\n"',
        '"' + "1,like a record\n" * 9 + '"',
    ]
    input_records = [f"{i},{item_names[i % 5]}" for i in range(10_000)]

    records = (
        read_records(landing, input_records)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )

    assert get_lines_in_file_order(records) == [HEADER, *input_records]
    assert max(Counter(record.task for record in records).values()) < 500


def test_plan_sorts_lines_once_for_blocks_and_once_for_records(landing, capsys):
    read_records(landing, ['1,"green\ntea"']).explain()

    assert (
        len(
            re.findall(
                r"Sort \[.*split#\w+ ASC NULLS FIRST, .*(?:line|_w\d+)#",
                capsys.readouterr().out,
            )
        )
        == 2
    )


@pytest.mark.parametrize("split_bytes", ["4k", "128m"])
def test_unclosed_quote_handling_is_independent_of_split_size(
    landing, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    lines = ['0,"tea', *(f"{i},oats" for i in range(1, 9000))]

    records = read_records(landing, lines).collect()

    assert get_lines_in_file_order(records) == [
        HEADER,
        "\n".join(lines[:MAX_RECORD_LINES]),
        *lines[MAX_RECORD_LINES:],
    ]
