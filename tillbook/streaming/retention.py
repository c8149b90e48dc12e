"""Incrementally update the retention mart without rescanning historical orders.

Keyed state counts shipped rows per customer and per customer and cell (week, item), and refunds per customer and week.
Subtracting the micro-batch's rows gives the previous counts, which determine each cell's delta. The deltas are applied
to the previous micro-batch's cells, so retries are idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.money import from_cents
from tillbook.operators.joins import union_all
from tillbook.operators.orders import IS_SHIPPED, filter_shipped_or_refunded
from tillbook.operators.retention import (
    CELL_KEYS,
    aggregate_cells,
    build_retention_mart,
)
from tillbook.schemas import F_CUSTOMER_RETENTION, TOTAL_TYPE, Table
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import start
from tillbook.streaming.state import with_running_totals

ORDER_COLUMNS = ("customer_id", "item_id", "date_time", "payment_amount", "status")

# Double-buffered by `turn`: each micro-batch reads the previous batch's partition and overwrites the other.
# Customers with refunds are counted in the week's cell with a null `item_id`.
RETENTION_CELLS = Table(
    "retention_cells",
    {
        "week_number": "int",
        "item_id": "bigint",
        "customers": "bigint",
        "revenue": TOTAL_TYPE,
        "new_customers": "bigint",
        "new_revenue": TOTAL_TYPE,
        "refunded_count": "bigint",
        "turn": "int",
    },
    partition="turn",
)

_STATE_KEYS = ("counter", "customer_id", *CELL_KEYS)

# The state stores the XOR of these values alongside each customer's row count. XOR cannot overflow and is its own
# inverse. For a customer with a single row, it equals that row's values, with a week or flag of 0 representing null.
_SINGLE_ROW_EXPRESSIONS = {
    "only_cents": "bigint(payment_amount * 100)",
    "only_week": "weekofyear(date_time)",
    "only_item": "item_id",
    "has_item": "int(item_id IS NOT NULL)",
}


def stream_retention(
    warehouse: Warehouse, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep `f_customer_retention` equal to a full rebuild after every micro-batch. Rows may arrive in any order."""
    counter_rows = (
        filter_shipped_or_refunded(orders, "customer_id")
        .withColumn(
            "counter",
            F.expr(
                f"explode(if({IS_SHIPPED}, array('customer', 'cell'), array('refund')))"
            ),
        )
        .selectExpr(
            "counter",
            "customer_id",
            "if(counter = 'customer', NULL, weekofyear(date_time)) AS week_number",
            "if(counter = 'cell', item_id, NULL) AS item_id",
            "1L AS order_rows",
            "if(counter = 'cell', payment_amount, NULL) AS revenue",
            *(
                f"if(counter = 'customer', {expr}, NULL) AS {name}"
                for name, expr in _SINGLE_ROW_EXPRESSIONS.items()
            ),
        )
    )
    aggregations = {
        "order_rows": "sum",
        **dict.fromkeys(_SINGLE_ROW_EXPRESSIONS, "bit_xor"),
    }
    writer = with_running_totals(
        counter_rows, _STATE_KEYS, aggregations
    ).writeStream.outputMode("update")
    return start(
        writer.foreachBatch(partial(_process_batch, warehouse)),
        warehouse,
        F_CUSTOMER_RETENTION.name,
        every,
    )


def _process_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    target_partition = batch_id % 2
    previous_cells = warehouse.read(RETENTION_CELLS).where(
        f"turn != {target_partition}"
    )
    updated_cells = aggregate_cells(
        union_all([previous_cells, _compute_cell_deltas(batch)]),
        counts=["refunded_count"],
    )
    warehouse.replace_partitions(
        RETENTION_CELLS, updated_cells.withColumn("turn", F.lit(target_partition))
    )

    cells = warehouse.read(RETENTION_CELLS).where(f"turn = {target_partition}")
    refunds = cells.groupBy("week_number").agg(
        F.expr("sum(refunded_count) AS refunded_count")
    )
    sales_cells = cells.where("customers > 0").drop("refunded_count")
    warehouse.replace(F_CUSTOMER_RETENTION, build_retention_mart(sales_cells, refunds))


def _compute_cell_deltas(batch: DataFrame) -> DataFrame:
    """Compute the signed cell deltas for each state key in the micro-batch."""
    # An aggregate over a single row duplicates that row, so drop it before the shuffle and the XOR yields the row.
    # For other customers, the micro-batch's rows cancel out of the aggregate, leaving the XOR of their earlier rows.
    key_totals = (
        batch.where("NOT is_total OR order_rows > 1")
        .groupBy(*_STATE_KEYS)
        .agg(
            F.expr("count_if(NOT is_total) AS rows_arrived"),
            F.expr("max(order_rows) AS rows_after"),
            *(F.bit_xor(name).alias(name) for name in _SINGLE_ROW_EXPRESSIONS),
            F.expr(f"cast(sum(revenue) AS {TOTAL_TYPE}) AS revenue"),
        )
        .withColumn("rows_before", F.expr("rows_after - rows_arrived"))
    )
    # A customer's first row increments `new_customers` in its cell, and their second row retracts that increment.
    key_deltas = key_totals.select(
        "*",
        F.expr(
            "if(counter = 'customer', int(rows_after = 1) - int(rows_before = 1), 0) AS new_customers"
        ),
        F.when(
            F.expr("rows_after = 1 OR rows_before = 1"), from_cents("only_cents")
        ).alias("only_amount"),
    )
    return key_deltas.where("counter != 'customer' OR new_customers != 0").selectExpr(
        "if(counter = 'customer', nullif(only_week, 0), week_number) AS week_number",
        "if(has_item = 1, only_item, item_id) AS item_id",
        "int(counter = 'cell' AND rows_before = 0) AS customers",
        "revenue",
        "new_customers",
        f"cast(new_customers * only_amount AS {TOTAL_TYPE}) AS new_revenue",
        "int(counter = 'refund' AND rows_before = 0) AS refunded_count",
    )
