"""Three days of synthetic shop data spanning an ISO year boundary, with hand-computed expected mart rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tests.building import deliver
from tillbook.schemas import (
    ACTIVITY,
    D_CITY,
    D_CUSTOMER,
    D_ITEM,
    F_CUSTOMER_RETENTION,
    F_SALES,
    ORDERS,
    RESEARCH,
)
from tillbook.sources.landing import LandingFolder

SUNDAY, MONDAY, TUESDAY = DAYS = (
    date(2024, 12, 29),
    date(2024, 12, 30),
    date(2024, 12, 31),
)

_HEADER = "id,uniq_id,date_time,city_id,city_name,customer_id,first_name,last_name,item_id,item_name,quantity,payment_amount"

FILES = {
    (ORDERS, None): [
        _HEADER,
        "1,old,2024-01-02 09:00:00,2,Beta,10,Ann,Lee,100,tea,1,10.00",
        "2,twice,2024-12-29 23:59:59,1,Alpha,10,Ann,Lee,100,tea,2,20.00",
        "3,twice,2024-12-29 23:59:59,1,Alpha,10,Ann,Lee,100,tea,9,99.00",
        "4,first,2024-12-29 08:00:00,1,Alpha,20,Bo,Kim,200,jam,1,5.50",
    ],
    (ORDERS, MONDAY): [
        f"{_HEADER},status",
        "1,moved,2024-12-30 00:00:00,3,Gamma,10,Ann,Lee,100,tea,3,30.00,shipped",
        "2,renamed,2024-12-30 10:00:00,1,Alpha,30,Cy,Fox,200,jelly,1,7.25,shipped",
        "3,refund,2024-12-30 11:00:00,1,Alpha,20,Bo,Kim,300,oat,1,4.00,refunded",
        "4,refund2,2024-12-30 12:00:00,1,Alpha,20,Bo,Kim,300,oats,1,4.00,refunded",
        "5,late,2024-12-28 12:00:00,2,Beta,40,Di,Ray,100,tea,1,8.00,shipped",
        "6,unknown,2024-12-30 13:00:00,2,Beta,50,Ed,Orr,100,tea,1,6.00,",
        "7,early,2024-12-31 09:00:00,1,Alpha,,,,100,tea,1,3.00,shipped",
    ],
    (ORDERS, TUESDAY): [
        "payment_amount,customer_id,item_id,date_time,uniq_id",
        "2.00,20,200,2024-12-31,second",
        "1.0.0,20,200,2024-12-31,damaged",
    ],
    (ACTIVITY, None): ["id,uniq_id,date_time", "1,x,2024-02-29 10:00:00"],
    (ACTIVITY, MONDAY): [
        "uniq_id,date_time,customer_id,action_name",
        "y,2024-12-30 09:00:00,10,cart",
    ],
    (ACTIVITY, TUESDAY): ["uniq_id"],
    (RESEARCH, None): ["date_id", "2024-12-29"],
    (RESEARCH, MONDAY): ["date_id", "2024-12-31"],
    (RESEARCH, TUESDAY): ["date_id", "2020-06-01 08:00:00"],
}

CALENDAR_KEYS = [
    *((key, SUNDAY) for key in (20240102, 20240229, 20241229)),
    *((key, MONDAY) for key in (20241228, 20241230, 20241231)),
    (20200601, TUESDAY),
]

MART_ROWS = {
    D_ITEM: [
        (100, "tea", SUNDAY),
        (200, "jam", SUNDAY),
        (300, "oat", MONDAY),
        (300, "oats", MONDAY),
    ],
    D_CITY: [(1, "Alpha", SUNDAY), (2, "Beta", SUNDAY), (3, "Gamma", MONDAY)],
    D_CUSTOMER: [
        (10, "Ann", "Lee", 2, SUNDAY),
        (20, "Bo", "Kim", 1, SUNDAY),
        (30, "Cy", "Fox", 1, MONDAY),
        (40, "Di", "Ray", 2, MONDAY),
        (50, "Ed", "Orr", 2, MONDAY),
    ],
    F_SALES: [
        (20241229, 100, 10, 1, 2, Decimal("20.00")),
        (20241229, 200, 20, 1, 1, Decimal("5.50")),
        (20241230, 100, 10, 3, 3, Decimal("30.00")),
        (20241230, 200, 30, 1, 1, Decimal("7.25")),
        (20241231, 100, None, 1, 1, Decimal("3.00")),
        (20241231, 200, 20, None, None, Decimal("2.00")),
    ],
    F_CUSTOMER_RETENTION: [
        ("weekly", 1, 100, 0, 1, 1, Decimal("0.00"), Decimal("40.00"), 1),
        ("weekly", 1, 200, 1, 1, 1, Decimal("7.25"), Decimal("2.00"), 1),
        ("weekly", 52, 100, 1, 1, 0, Decimal("8.00"), Decimal("20.00"), 0),
        ("weekly", 52, 200, 0, 1, 0, Decimal("0.00"), Decimal("5.50"), 0),
    ],
}


def deliver_all_files(landing: LandingFolder) -> LandingFolder:
    for (feed, day), lines in FILES.items():
        deliver(landing, feed, day, *lines)
    return landing
