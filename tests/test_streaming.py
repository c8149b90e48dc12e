"""Test that streaming output is independent of micro-batch boundaries and restarts."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import list_data_files, deliver, make_dataframe, orders
from tests.comparing import assert_matches_definition, to_multiset
from tillbook.operators.dimensions import CUSTOMER
from tillbook.operators.orders import loaded_after, loaded_by, shipped
from tillbook.operators.retention import f_customer_retention
from tillbook.schemas import (
    ACTIVITY,
    D_CUSTOMER,
    MALFORMED_LINE_TABLES,
    F_CUSTOMER_RETENTION,
    ORDERS,
)
from tillbook.sources.dataset import SALES_DAY, Dataset
from tillbook.sources.inbox import Inbox
from tillbook.streaming import carts, ingest, retention, sales
from tillbook.streaming.runner import start, await_streams

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


@pytest.fixture
def data(spark, awkward_dataset):
    return Dataset(spark, awkward_dataset)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, ORDERS, str(tmp_path / "inbox"))


def run_with_simulated_crash(warehouse, start_streams):
    """Run the streams, then restart them as if they had crashed between the sink write and the checkpoint commit."""
    await_streams(*start_streams())
    for commits_dir in Path(warehouse.root).glob("streams/*/commits"):
        last_batch_id = max(
            int(commit_file.name) for commit_file in commits_dir.glob("[0-9]*")
        )
        for commit_file in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / commit_file).unlink()
    await_streams(*start_streams())


def split_out_of_order(df, num_batches):
    """Split rows into batches by hash, ignoring event time and load date."""
    return [
        df.where(f"pmod(hash(*), {num_batches}) = {index}")
        for index in range(num_batches)
    ]


def split_in_load_order(df):
    return [loaded_by(df, SALES_DAY), loaded_after(df, SALES_DAY)]


def make_cart_actions(spark, *rows):
    """Build an activity DataFrame in which each row overrides columns of a default cart action."""
    defaults = {
        "customer_id": 1,
        "date_time": "2025-01-02 11:30",
        "action_name": "cart",
        "load_date": MONDAY,
    }
    return make_dataframe(spark, ACTIVITY, ({**defaults, **row} for row in rows))


def test_increments_load_exactly_once_in_any_order(warehouse, landing):
    def start_streams():
        return [ingest.stream_increments(warehouse, landing, ORDERS)]

    deliver(landing, ORDERS, TUESDAY, "uniq_id,quantity", "a,2", "a,3", "b,x")
    await_streams(*start_streams())
    deliver(landing, ORDERS, MONDAY, "status,quantity,uniq_id", ",1,a")
    run_with_simulated_crash(warehouse, start_streams)

    staged = warehouse.read(ORDERS).select("uniq_id", "quantity", "status", "load_date")
    assert to_multiset(staged) == to_multiset(
        [("a", 1, None, MONDAY), ("a", 2, "shipped", TUESDAY)]
    )
    assert warehouse.read(MALFORMED_LINE_TABLES[ORDERS]).count() == 1

    files_before = list_data_files(warehouse.root)
    await_streams(*start_streams())
    assert list_data_files(warehouse.root) == files_before


def test_increment_part_files_can_arrive_separately(warehouse, landing):
    for part, lines in (("2.csv", ["a,2", "b,2"]), ("1.csv", ["a,1"])):
        deliver(landing, ORDERS, MONDAY, "uniq_id,quantity", *lines, part=part)
        await_streams(ingest.stream_increments(warehouse, landing, ORDERS))

    assert to_multiset(
        warehouse.read(ORDERS).select("uniq_id", "quantity")
    ) == to_multiset([("a", 1), ("b", 2)])


def test_customers_are_inserted_once(warehouse, inbox, data):
    warehouse.append(D_CUSTOMER, data.stored(D_CUSTOMER))
    for index, batch in enumerate(split_in_load_order(data.orders)):
        inbox.deliver(str(index), batch)
        run_with_simulated_crash(
            warehouse,
            lambda: [ingest.stream_dimension(warehouse, inbox.stream(), CUSTOMER)],
        )

    customers = warehouse.read(D_CUSTOMER).withColumnRenamed("added_on", "load_date")
    assert_matches_definition(
        customers.where("load_date IS NOT NULL"), "stream_d_customer", data.folder
    )
    assert to_multiset(
        customers.where("load_date IS NULL").drop("load_date")
    ) == to_multiset(data.stored(D_CUSTOMER))


def test_records_are_deduplicated_across_batches(warehouse, inbox, data):
    for index, batch in enumerate(split_in_load_order(data.orders)):
        inbox.deliver(str(index), batch)
        run_with_simulated_crash(
            warehouse,
            lambda: [ingest.stream_first_deliveries(warehouse, inbox.stream())],
        )

    deduplicated = warehouse.read(ingest.FIRST_DELIVERIES).drop("batch_id")
    assert_matches_definition(deduplicated, "stream_first_deliveries", data.folder)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_deduplication_keeps_only_first_load(
    spark, warehouse, inbox, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    columns = ("uniq_id", "load_date", "quantity")
    null_id_row = (None, MONDAY, 1)
    originals = [
        ("once", MONDAY, 1),
        ("resent", MONDAY, 1),
        ("resent", MONDAY, None),
        ("undated", None, 1),
        null_id_row,
    ]
    batches = {
        "first": [
            *originals,
            *originals[1:],
            ("resent", TUESDAY, 2),
            ("resent", None, 3),
        ],
        "second": [
            ("once", MONDAY, 1),
            ("resent", TUESDAY, 4),
            ("new", TUESDAY, 1),
            null_id_row,
        ],
    }
    for name, rows in batches.items():
        inbox.deliver(name, orders(spark, *(dict(zip(columns, row)) for row in rows)))
        await_streams(ingest.stream_first_deliveries(warehouse, inbox.stream()))

    deduplicated = warehouse.read(ingest.FIRST_DELIVERIES).select(*columns)
    assert to_multiset(deduplicated) == to_multiset(
        [*originals, ("new", TUESDAY, 1), null_id_row, null_id_row]
    )


def test_late_orders_update_hourly_aggregates(warehouse, inbox, data):
    for index, batch in enumerate(split_out_of_order(data.orders, 2)):
        inbox.deliver(str(index), batch)
        run_with_simulated_crash(
            warehouse,
            lambda: [sales.stream_hourly_city_sales(warehouse, inbox.stream())],
        )

    hourly_sales = warehouse.read(sales.HOURLY_CITY_SALES).drop("month_id")
    assert_matches_definition(hourly_sales, "stream_hourly_city_sales", data.folder)


def test_retention_matches_full_rebuild_after_every_batch(
    spark, warehouse, inbox, data
):
    first, second = split_out_of_order(data.orders, 2)
    cumulative_orders = orders(spark)
    for index, batch in enumerate(
        [first, orders(spark, {"status": "refunded"}), second]
    ):
        inbox.deliver(str(index), batch)
        run_with_simulated_crash(
            warehouse, lambda: [retention.stream_retention(warehouse, inbox.stream())]
        )

        cumulative_orders = cumulative_orders.unionByName(batch)
        assert to_multiset(warehouse.read(F_CUSTOMER_RETENTION)) == to_multiset(
            f_customer_retention(cumulative_orders)
        )


def test_repeat_order_retracts_new_customer_contribution(spark, warehouse, inbox):
    edge_cases = [
        {},
        {"item_id": None, "date_time": None, "payment_amount": None},
        {"item_id": 0, "date_time": "2020-12-31", "payment_amount": "0.00"},
        {"item_id": 2**63 - 1, "payment_amount": "999999999999.99"},
        {"item_id": -(2**63), "payment_amount": "-400000000000.01"},
    ]
    pairs = list(
        enumerate((first, second) for first in edge_cases for second in edge_cases)
    )
    first_orders = [{**first, "customer_id": index} for index, (first, _) in pairs]
    repeat_orders = [{**second, "customer_id": index} for index, (_, second) in pairs]
    one_time_orders = [
        {**row, "customer_id": -1 - index} for index, row in enumerate(edge_cases)
    ]
    others = [
        {"customer_id": None},
        {"status": "refunded"},
        {"status": "refunded", "date_time": None},
    ]

    cumulative_rows = []
    for index, rows in enumerate(
        [
            first_orders + one_time_orders + others,
            repeat_orders + repeat_orders[::2] + others,
            first_orders,
        ]
    ):
        inbox.deliver(str(index), orders(spark, *rows))
        await_streams(retention.stream_retention(warehouse, inbox.stream()))

        cumulative_rows += rows
        assert to_multiset(warehouse.read(F_CUSTOMER_RETENTION)) == to_multiset(
            f_customer_retention(orders(spark, *cumulative_rows))
        )


def test_retention_state_stores_only_counts_for_cells_and_refunds(
    spark, warehouse, inbox
):
    inbox.deliver("first", orders(spark, {}, {}, {"status": "refunded"}))
    await_streams(retention.stream_retention(warehouse, inbox.stream()))

    state = spark.read.format("statestore").load(
        warehouse.progress_location(F_CUSTOMER_RETENTION.name)
    )
    state_values = {
        row.key.counter: [value for value in row.value if value is not None]
        for row in state.collect()
    }
    assert (state_values["cell"], state_values["refund"]) == ([2], [1])


def test_carts_match_early_and_late_arriving_orders(spark, warehouse, inbox):
    activity = Inbox(spark, ACTIVITY, inbox.root)

    def run_and_get_abandoned_times():
        sources = activity.stream(), inbox.stream()
        run_with_simulated_crash(
            warehouse, lambda: [carts.stream_abandoned_carts(warehouse, *sources)]
        )
        return sorted(
            row.cart_time for row in warehouse.read(carts.ABANDONED_CARTS).collect()
        )

    times = [
        "2024-10-31 23:29:59",
        "2024-10-31 23:30",
        "2024-11-01 00:30",
        "2024-11-01 00:30:01",
        "2025-01-02 11:45",
    ]
    times = [datetime.fromisoformat(time) for time in times]
    inbox.deliver("early", orders(spark, {"date_time": "2025-01-02 12:00"}))
    assert run_and_get_abandoned_times() == []

    cart = {"customer_id": 1, "action_name": "cart", "load_date": MONDAY}
    activity.deliver(
        "carts",
        make_dataframe(
            spark, ACTIVITY, [{**cart, "date_time": time} for time in times * 2]
        ),
    )
    assert run_and_get_abandoned_times() == times[:4]

    inbox.deliver(
        "late",
        orders(
            spark,
            {"date_time": "2024-11-01 00:30"},
            {"date_time": times[3], "customer_id": 2},
        ),
    )
    assert run_and_get_abandoned_times() == [times[0], times[3]]


def test_cart_stream_reads_each_order_once(spark, warehouse, inbox):
    activity = Inbox(spark, ACTIVITY, inbox.root)
    inbox.deliver("first", orders(spark, *({"customer_id": n} for n in range(50))))
    stream = carts.stream_abandoned_carts(warehouse, activity.stream(), inbox.stream())
    await_streams(stream)

    assert sum(progress.numInputRows for progress in stream.recentProgress) == 50


def test_cart_stream_ignores_ineligible_rows_and_rewrites_only_changed_partitions(
    spark, warehouse, inbox
):
    activity = Inbox(spark, ACTIVITY, inbox.root)
    unchanged_partition = (
        f"{warehouse.location(carts.ABANDONED_CARTS)}/date_id=20250102"
    )
    incomplete = [{"customer_id": None}, {"date_time": None}]
    next_day = {"customer_id": 2, "date_time": "2025-01-03 09:00"}

    def run_and_get_customers(name, actions, purchases):
        activity.deliver(name, make_cart_actions(spark, *actions))
        inbox.deliver(name, orders(spark, *purchases))
        await_streams(
            carts.stream_abandoned_carts(warehouse, activity.stream(), inbox.stream())
        )
        return sorted(
            row.customer_id for row in warehouse.read(carts.ABANDONED_CARTS).collect()
        )

    actions = [{}, {}, next_day, {"customer_id": 3, "action_name": None}, *incomplete]
    assert run_and_get_customers(
        "first", actions, [{"status": None}, {"status": "refunded"}, *incomplete]
    ) == [1, 2]
    files_before = list_data_files(unchanged_partition)

    assert run_and_get_customers(
        "second", [{"customer_id": 4}], [{"customer_id": 4}, next_day, next_day]
    ) == [1]
    assert run_and_get_customers("empty", [], []) == [1]
    assert files_before and list_data_files(unchanged_partition) == files_before

    assert run_and_get_customers("again", [{}, next_day], []) == [1]


def test_small_batch_updates_state_only_for_its_keys(spark, warehouse, inbox):
    activity = Inbox(spark, ACTIVITY, inbox.root)
    batches = {"large": range(500), "small": [7, 500]}
    for name, customer_ids in batches.items():
        inbox.deliver(
            name,
            orders(
                spark, *({"uniq_id": f"r{n}", "customer_id": n} for n in customer_ids)
            ),
        )
        streams = [
            ingest.stream_first_deliveries(warehouse, inbox.stream()),
            retention.stream_retention(warehouse, inbox.stream()),
            carts.stream_abandoned_carts(warehouse, activity.stream(), inbox.stream()),
        ]
        await_streams(*streams)

    states = [stream.lastProgress.stateOperators[0] for stream in streams]
    assert [(state.numRowsUpdated, state.numRowsTotal) for state in states] == [
        (2, 501),
        (4, 1002),
        (4, 1002),
    ]
    assert all("rocksdbGetCount" in state.customMetrics for state in states)
    assert (
        warehouse.read(ingest.FIRST_DELIVERIES).where("batch_id = 1").first().uniq_id
        == "r500"
    )


def test_stream_failure_stops_other_streams(spark, warehouse, inbox):
    def fail_batch(_batch, _batch_id):
        raise ConnectionError("the disk went away")

    inbox.deliver("first", orders(spark, {}))
    healthy = start(
        inbox.stream().writeStream.format("noop"),
        warehouse,
        "healthy",
        every="1 second",
    )
    failing = start(
        inbox.stream().writeStream.foreachBatch(fail_batch),
        warehouse,
        "failing",
        every="1 second",
    )

    with pytest.raises(StreamingQueryException, match="went away"):
        await_streams(healthy, failing)
    assert not healthy.isActive
