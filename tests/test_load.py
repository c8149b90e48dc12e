"""Test loading files from the landing zone into staging."""

from __future__ import annotations

import gzip
from datetime import date, datetime

import pytest

from tests.building import deliver, make_dataframe
from tests.comparing import to_multiset
from tillbook.operators.records import MAX_RECORD_LINES
from tillbook.plans.load import LoadOptions, load_files, load_staging, next_load
from tillbook.schemas import (
    ACTIVITY,
    MALFORMED_LINE_TABLES,
    FEED_FILES,
    FEED_LINES,
    ORDERS,
    RESEARCH,
)
from tillbook.sources.export import unpack_export
from tillbook.sources.journal import LoadReport
from tillbook.sources.landing import INCREMENT, SNAPSHOT, DeliveryError

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def load_orders(warehouse, landing, load_date=MONDAY):
    (report,) = load_staging(
        warehouse, landing, load_date, feeds=[ORDERS], kind=INCREMENT
    )
    return report


def staged(warehouse, *columns):
    return to_multiset(warehouse.read(ORDERS).select(*columns))


def test_every_line_is_staged_quarantined_or_deduplicated(warehouse, landing):
    deliver(
        landing,
        ORDERS,
        MONDAY,
        "id,uniq_id,quantity",
        "1,a,x",
        "2,a,1",
        "3,a,2",
        "4,,3",
        "5,NA,4",
        "",
        "7,b,5",
    )

    assert load_orders(warehouse, landing) == LoadReport(
        ORDERS.name, MONDAY, INCREMENT, 7, 2, 2, 3
    )
    assert staged(warehouse, "uniq_id", "quantity") == to_multiset(
        [("a", 1), (None, 3), ("b", 5)]
    )
    assert to_multiset(warehouse.read(MALFORMED_LINE_TABLES[ORDERS])) == to_multiset(
        [("value", "quantity", "1,a,x", MONDAY), ("layout", None, "", MONDAY)]
    )


def test_status_defaults_only_when_its_column_is_absent(warehouse, landing):
    deliver(landing, ORDERS, MONDAY, "uniq_id", "a")
    deliver(landing, ORDERS, TUESDAY, "status,uniq_id", ",b", "refunded,c")
    load_files(
        warehouse,
        landing,
        [landing.find(ORDERS, INCREMENT, day) for day in (MONDAY, TUESDAY)],
    )

    assert staged(warehouse, "uniq_id", "status") == to_multiset(
        [("a", "shipped"), ("b", None), ("c", "refunded")]
    )


def test_keeps_duplicates_across_files_and_in_files_without_record_ids(
    warehouse, landing
):
    days = [MONDAY, TUESDAY, date(2025, 1, 8)]
    deliver(landing, ORDERS, days[0], "uniq_id,quantity", "a,1")
    deliver(landing, ORDERS, days[1], "uniq_id,quantity", "a,1")
    deliver(landing, ORDERS, days[2], "quantity", "2", "2")
    load_files(
        warehouse, landing, [landing.find(ORDERS, INCREMENT, day) for day in days]
    )

    assert staged(warehouse, "uniq_id", "quantity") == to_multiset(
        [("a", 1), ("a", 1), (None, 2), (None, 2)]
    )


def test_deduplication_keeps_first_line_across_input_splits(
    warehouse, landing, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    deliver(
        landing,
        ORDERS,
        MONDAY,
        "uniq_id,quantity",
        *(f"r{i * 7 % 997},{i}" for i in range(4000)),
    )

    assert load_orders(warehouse, landing).duplicate_lines == 4000 - 997
    assert staged(warehouse, "quantity") == to_multiset([(i,) for i in range(997)])


def test_reads_part_files_in_numeric_order(warehouse, landing):
    for part_number in (10, 9, 11):
        deliver(
            landing,
            ORDERS,
            MONDAY,
            "uniq_id,quantity",
            f"a,{part_number}",
            part=f"part-{part_number}.csv",
        )

    assert load_orders(warehouse, landing) == LoadReport(
        ORDERS.name, MONDAY, INCREMENT, 3, 0, 2, 1
    )
    assert staged(warehouse, "quantity") == to_multiset([(9,)])


def test_rejects_part_files_with_different_headers(warehouse, landing):
    deliver(landing, ORDERS, MONDAY, "item_id,quantity", "1,2", part="1.csv")
    deliver(landing, ORDERS, MONDAY, "quantity,item_id", "3,4", part="2.csv")

    with pytest.raises(DeliveryError, match="same header"):
        load_orders(warehouse, landing)
    assert warehouse.read(ORDERS).isEmpty()


def test_loads_gzip_file_with_crlf_and_bom(warehouse, landing):
    text = '\N{BYTE ORDER MARK}"uniq_id",quantity\r\na,1\r\nb,2'
    deliver(landing, ORDERS, MONDAY, part="1.csv.gz").write_bytes(
        gzip.compress(text.encode())
    )

    assert load_orders(warehouse, landing).lines_read == 2
    assert staged(warehouse, "uniq_id", "quantity") == to_multiset([("a", 1), ("b", 2)])


def test_quarantines_repeated_header(warehouse, landing):
    deliver(landing, ORDERS, MONDAY, "uniq_id,quantity", "a,1", "uniq_id,quantity")

    assert load_orders(warehouse, landing) == LoadReport(
        ORDERS.name, MONDAY, INCREMENT, 2, 1, 0, 1
    )
    assert to_multiset(warehouse.read(MALFORMED_LINE_TABLES[ORDERS])) == to_multiset(
        [("value", "quantity", "uniq_id,quantity", MONDAY)]
    )


def test_stages_valid_line_identical_to_header(warehouse, landing):
    deliver(
        landing,
        ORDERS,
        MONDAY,
        "uniq_id,status",
        "a,new",
        "uniq_id,status",
        part="1.csv",
    )
    deliver(landing, ORDERS, MONDAY, "uniq_id,status", "uniq_id,later", part="2.csv")

    assert load_orders(warehouse, landing) == LoadReport(
        ORDERS.name, MONDAY, INCREMENT, 3, 0, 1, 2
    )
    assert staged(warehouse, "uniq_id", "status") == to_multiset(
        [("a", "new"), ("uniq_id", "status")]
    )


@pytest.mark.parametrize("split_bytes", ["23", "1m"])
def test_loads_multiline_csv_with_declared_extra_column(
    warehouse, landing, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    options = LoadOptions({ORDERS.name: {"note": "string"}}, ordinary_csv=True)
    long_note = "\n".join(["x,2025-01-01,looks like a record"] * 4)
    records = [
        'a,2025-01-05T10:00:00.25,"two\r\n""lines"""\r',
        'b,2025-01-05,a stray " quote',
        f'c,2025-01-05 10:00,"{long_note}"',
        '"d\n",,"\n\n"',
        "a,,again",
        'e,2025-01-05T24:00:00,"no such\ntime"',
        "f,2025-01-05T23:59:59.999999,",
    ]
    deliver(landing, ORDERS, MONDAY, "uniq_id,date_time,note\r", *records)
    with pytest.raises(DeliveryError, match="lacks: note"):
        load_orders(warehouse, landing)

    reports = load_staging(warehouse, landing, MONDAY, [ORDERS], INCREMENT, options)

    assert reports == [LoadReport(ORDERS.name, MONDAY, INCREMENT, 7, 2, 1, 4)]
    assert to_multiset(
        warehouse.read(options.table(ORDERS)).select("uniq_id", "date_time", "note")
    ) == to_multiset(
        [
            ("a", datetime(2025, 1, 5, 10, 0, 0, 250_000), 'two\r\n"lines"'),
            ("c", datetime(2025, 1, 5, 10), long_note),
            ("d\n", None, "\n\n"),
            ("f", datetime(2025, 1, 5, 23, 59, 59, 999_999), None),
        ]
    )


def test_unclosed_quote_is_limited_to_max_record_lines(warehouse, landing):
    deliver(landing, ORDERS, MONDAY, "quantity", '"1', *["2"] * (MAX_RECORD_LINES + 4))

    reports = load_staging(
        warehouse, landing, MONDAY, [ORDERS], INCREMENT, LoadOptions(ordinary_csv=True)
    )

    assert reports == [LoadReport(ORDERS.name, MONDAY, INCREMENT, 6, 1, 0, 5)]


@pytest.mark.parametrize(
    "column",
    [{"reason": "string"}, {"a b": "string"}, {"status": "date"}, {"note": "binary"}],
)
def test_extra_columns_require_valid_unused_name_and_supported_type(column):
    with pytest.raises(ValueError, match="needs a name"):
        LoadOptions({ORDERS.name: column})


@pytest.mark.parametrize(
    "lines", [["uniq_id,colour"], ["uniq_id,uniq_id"], ["uniq_id,load_date"], []]
)
def test_rejects_invalid_headers(warehouse, landing, lines):
    deliver(landing, ORDERS, MONDAY, *lines)

    with pytest.raises(DeliveryError):
        load_orders(warehouse, landing)


def test_stages_nothing_when_a_file_is_missing(warehouse, landing):
    deliver(landing, ORDERS, MONDAY, "uniq_id", "a")
    deliver(landing, ACTIVITY, MONDAY, "uniq_id", "a")

    with pytest.raises(FileNotFoundError, match=RESEARCH.name):
        load_staging(warehouse, landing, MONDAY, kind=INCREMENT)
    assert not warehouse.holds(ORDERS)


def test_reload_overwrites_only_its_load_date_partition(warehouse, landing):
    for day in (MONDAY, TUESDAY):
        deliver(landing, ORDERS, day, "uniq_id,quantity", "a,1", "b,x")
        load_orders(warehouse, landing, day)
    deliver(landing, ORDERS, TUESDAY, "uniq_id,quantity")

    assert load_orders(warehouse, landing, TUESDAY) == LoadReport(
        ORDERS.name, TUESDAY, INCREMENT, 0, 0, 0, 0
    )
    assert staged(warehouse, "load_date") == to_multiset([(MONDAY,)])
    assert to_multiset(
        warehouse.read(MALFORMED_LINE_TABLES[ORDERS]).select("load_date")
    ) == to_multiset([(MONDAY,)])
    assert to_multiset(
        warehouse.journal.loads().select("load_date", "lines_read")
    ) == to_multiset([(MONDAY, 2), (TUESDAY, 0)])


def test_next_load_is_incremental_when_any_feed_has_earlier_rows(spark, warehouse):
    assert next_load(warehouse, MONDAY) == SNAPSHOT
    warehouse.append(RESEARCH, make_dataframe(spark, RESEARCH, [{"load_date": MONDAY}]))

    assert next_load(warehouse, MONDAY) == SNAPSHOT
    assert next_load(warehouse, TUESDAY) == INCREMENT


def test_unpack_export_preserves_line_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    defaults = {"feed": ORDERS.name, "kind": INCREMENT, "header": "quantity"}
    files = [
        {**defaults, "file_id": 1, "load_date": MONDAY},
        {**defaults, "file_id": 2, "load_date": TUESDAY},
    ]
    lines = [{"line_id": -i, "file_id": 1, "line_text": str(i)} for i in range(500)]
    unpack_export(
        make_dataframe(spark, FEED_FILES, files),
        make_dataframe(spark, FEED_LINES, lines),
        str(tmp_path),
    )

    monday_parts, tuesday_parts = (
        [
            part.read_text().splitlines()
            for part in sorted(tmp_path.glob(f"increments/*{day}/*/part-*"))
        ]
        for day in (MONDAY, TUESDAY)
    )
    assert len(monday_parts) > 1 and {part[0] for part in monday_parts} == {"quantity"}
    assert [line for part in monday_parts for line in part[1:]] == [
        str(i) for i in reversed(range(500))
    ]
    assert tuesday_parts == [["quantity"]]
