"""Tests of the date dimension, using Python's standard library as the reference."""

from __future__ import annotations

from calendar import monthrange
from datetime import date, timedelta

from tests.building import make_dataframe
from tests.comparing import to_multiset
from tillbook.plans.marts import extend_calendar
from tillbook.schemas import ACTIVITY, D_CALENDAR, ORDERS, RESEARCH


def expected_calendar_row(day):
    quarter = (day.month + 2) // 3
    quarter_start = date(day.year, quarter * 3 - 2, 1)
    iso_year, week, weekday = day.isocalendar()
    return {
        "date_id": int(day.isoformat().replace("-", "")),
        "date_actual": day,
        "epoch": int((day - date(1970, 1, 1)).total_seconds()),
        "day_suffix": (
            "th"
            if day.day // 10 == 1
            else {1: "st", 2: "nd", 3: "rd"}.get(day.day % 10, "th")
        ),
        "day_name": day.strftime("%A"),
        "day_of_week": weekday,
        "day_of_month": day.day,
        "day_of_quarter": (day - quarter_start).days + 1,
        "day_of_year": day.timetuple().tm_yday,
        "week_of_month": (day.day + 6) // 7,
        "week_of_year": week,
        "week_of_year_iso": f"{iso_year:04}-W{week:02}",
        "month_actual": day.month,
        "month_name": day.strftime("%B"),
        "month_name_abbreviated": day.strftime("%b"),
        "quarter_actual": quarter,
        "quarter_name": ["First", "Second", "Third", "Fourth"][quarter - 1],
        "year_actual": day.year,
        "first_day_of_week": day - timedelta(days=weekday - 1),
        "last_day_of_week": day + timedelta(days=7 - weekday),
        "first_day_of_month": day.replace(day=1),
        "last_day_of_month": day.replace(day=monthrange(day.year, day.month)[1]),
        "first_day_of_quarter": quarter_start,
        "last_day_of_quarter": date(
            day.year, quarter * 3, monthrange(day.year, quarter * 3)[1]
        ),
        "first_day_of_year": date(day.year, 1, 1),
        "last_day_of_year": date(day.year, 12, 31),
        "mmyyyy": f"{day.month:02}{day.year:04}",
        "mmddyyyy": f"{day.month:02}{day.day:02}{day.year:04}",
        "weekend_indr": weekday > 5,
    }


def test_inserts_each_staged_date_once_without_filling_gaps(spark, warehouse):
    load_date = date(2025, 1, 5)
    rows_by_feed = {
        ORDERS: [
            {"date_time": "2025-01-01 23:59:59", "status": "cancelled"},
            {"date_time": None},
        ],
        ACTIVITY: [
            {"date_time": "2025-01-01 00:00:00"},
            {"date_time": "1969-12-31 23:00:00"},
        ],
        RESEARCH: [{"date_id": "2025-01-04"}],
    }
    staging = {
        feed: make_dataframe(
            spark, feed, ({**row, "load_date": load_date} for row in rows)
        )
        for feed, rows in rows_by_feed.items()
    }
    for _ in range(2):
        extend_calendar(warehouse, staging, load_date)

    assert to_multiset(warehouse.read(D_CALENDAR).select("date_id")) == to_multiset(
        [(19691231,), (20250101,), (20250104,)]
    )
