"""Test edge cases in the business rules for the dimensions, the sales fact table and the retention mart."""

from __future__ import annotations

from datetime import date

from tests.building import make_dataframe, orders
from tests.comparing import to_multiset
from tillbook.operators.dimensions import CUSTOMER, ITEM, find_new_members
from tillbook.operators.retention import f_customer_retention
from tillbook.plans.marts import write_sales
from tillbook.schemas import D_CALENDAR, D_CUSTOMER, D_ITEM, F_SALES

DAY = date(2025, 1, 2)
COUNT_COLUMNS = ("new_customers_count", "returning_customers_count")
REVENUE_COLUMNS = ("new_customers_revenue", "returning_customers_revenue")


def make_calendar_df(spark, *days):
    rows = ({"date_actual": day, "date_id": f"{day:%Y%m%d}"} for day in days)
    return make_dataframe(spark, D_CALENDAR.only("date_actual", "date_id"), rows)


def test_existing_ids_ignore_renames_and_new_ids_keep_all_distinct_names(spark):
    existing_df = make_dataframe(
        spark, D_ITEM, [{"item_id": 1, "item_name": "tea"}, {"item_id": None}]
    )
    names = [(1, "chai"), (2, "oat"), (2, "oat"), (2, "Oat"), (2, None), (None, "rye")]
    orders_df = orders(
        spark,
        *({"item_id": item, "item_name": name, "status": None} for item, name in names),
    )

    assert to_multiset(find_new_members(orders_df, existing_df, ITEM)) == to_multiset(
        [(2, "oat"), (2, "Oat"), (2, None)]
    )


def test_new_customer_gets_max_city_id_per_name(spark):
    cities = [("Ann", 9), ("Ann", 2), ("Ann", None), ("Anne", None)]
    orders_df = orders(
        spark, *({"first_name": name, "city_id": city} for name, city in cities)
    )

    new_members_df = find_new_members(
        orders_df, make_dataframe(spark, D_CUSTOMER, []), CUSTOMER
    )
    assert to_multiset(new_members_df) == to_multiset(
        [(1, "Ann", None, 9), (1, "Anne", None, None)]
    )


def test_overwrite_with_no_sales_clears_only_that_day(spark, warehouse):
    next_day = date(2025, 1, 3)
    calendar_df = make_calendar_df(spark, DAY, next_day)
    write_sales(
        warehouse,
        orders(spark, {}, {"date_time": "2025-01-03"}),
        calendar_df,
        DAY,
        next_day,
    )
    write_sales(warehouse, orders(spark), calendar_df, DAY, DAY)

    assert to_multiset(warehouse.read(F_SALES).select("date_id")) == to_multiset(
        [(20250103,)]
    )


def test_any_second_shipped_row_makes_a_customer_returning(spark):
    orders_df = orders(
        spark,
        *(
            {"customer_id": customer, "item_id": customer}
            for customer in (1, 2, 2, 3, 4)
        ),
        {"customer_id": 3, "item_id": None, "date_time": None},
        {"customer_id": 4, "item_id": 4, "status": "refunded"},
        {"customer_id": None, "item_id": 5},
    )

    assert to_multiset(
        f_customer_retention(orders_df).select("period_id", "item_id", *COUNT_COLUMNS)
    ) == to_multiset(
        [(1, 1, 1, 0), (1, 2, 0, 1), (1, 3, 0, 1), (None, None, 0, 1), (1, 4, 1, 0)]
    )


def test_same_week_number_across_years_is_one_period(spark):
    orders_df = orders(
        spark,
        {"date_time": "2024-01-02"},
        {"date_time": "2024-12-30"},
        {"date_time": "2021-01-01"},
    )

    periods_df = f_customer_retention(orders_df).select(
        "period_id", "returning_customers_count", "returning_customers_revenue"
    )
    assert to_multiset(periods_df) == to_multiset([(1, 1, 20), (53, 1, 10)])


def test_weekly_distinct_refunded_customer_count_applies_to_every_item(spark):
    orders_df = orders(
        spark,
        {"item_id": 1},
        {"item_id": 2},
        {"item_id": 1, "date_time": None},
        *(
            {"item_id": 9, "status": "refunded", "customer_id": customer}
            for customer in (5, 5, 6, None)
        ),
        {"status": "refunded", "date_time": None},
    )

    refunds_df = f_customer_retention(orders_df).select(
        "period_id", "item_id", "refunded_customer_count", "customers_refunded"
    )
    assert to_multiset(refunds_df) == to_multiset(
        [(1, 1, 2, 2), (1, 2, 2, 2), (None, 1, 0, 0)]
    )


def test_revenue_is_null_only_when_group_has_one_customer_type_and_all_null_amounts(
    spark,
):
    purchases = [
        (1, 1, None),
        (2, 99, None),
        (3, 3, None),
        (3, 99, None),
        (4, 4, "5"),
        (4, 99, None),
    ]
    orders_df = orders(
        spark,
        *(
            dict(zip(("item_id", "customer_id", "payment_amount"), row))
            for row in purchases
        ),
    )

    revenue_df = f_customer_retention(orders_df).select("item_id", *REVENUE_COLUMNS)
    assert to_multiset(revenue_df) == to_multiset(
        [(1, None, 0), (2, 0, None), (3, 0, 0), (4, 5, 0)]
    )
