"""The daily job, from delivered files to marts."""

from __future__ import annotations

from datetime import date
from itertools import dropwhile, takewhile

from tillbook.functions.dates import days_between
from tillbook.plans.load import LoadOptions, load_files, load_staging, next_load
from tillbook.plans.marts import backfill_marts
from tillbook.schemas import FEEDS
from tillbook.sources.journal import LoadReport
from tillbook.sources.landing import INCREMENT, LandingFolder
from tillbook.sources.warehouse import Warehouse


def run_day(
    warehouse: Warehouse,
    landing: LandingFolder,
    day: date,
    options: LoadOptions = LoadOptions(),
) -> list[LoadReport]:
    """Stage the day's three files, refresh the marts, and rebuild retention from all staged orders.

    Rerunning the latest day is idempotent. A missing or rejected file raises before any mart changes.
    """
    reports = load_staging(warehouse, landing, day, options=options)
    backfill_marts(warehouse, day, day, retention_through=date.max)
    return reports


def catch_up(
    warehouse: Warehouse,
    landing: LandingFolder,
    first_day: date,
    last_day: date,
    days_per_pass: int = 1,
    options: LoadOptions = LoadOptions(),
) -> list[LoadReport]:
    """Process a date range in order, finishing each day's marts before staging the next day.

    Only the first day can load snapshots. A larger `days_per_pass` batches that many increments into one pass with
    the same result, so a week's backlog can scan the order history just once. A missing or rejected file raises after
    the preceding days are finished; to guarantee this, days are never batched when `max_damaged_share` is set.

    To resume after an interruption, rerun with the same range. Processing starts at the first day with an unloaded
    file or unfinished marts. Later finished days are reprocessed too, because they may depend on that day's rows.
    """
    journal = warehouse.journal

    def is_complete(day: date) -> bool:
        return journal.is_loaded(day) and journal.is_finished(day)

    pending_days = list(dropwhile(is_complete, days_between(first_day, last_day)))
    for day in filter(is_complete, pending_days):
        journal.open_day(day)
    reports = []
    while pending_days:
        kind = (
            next_load(warehouse, first_day)
            if pending_days[0] == first_day
            else INCREMENT
        )
        next_days = (
            pending_days[1:days_per_pass]
            if kind == INCREMENT and options.max_damaged_share is None
            else []
        )
        batch_days = [pending_days[0], *takewhile(landing.has_increments, next_days)]
        deliveries = [
            landing.find(options.table(feed), kind, day)
            for day in batch_days
            for feed in FEEDS
        ]
        reports += load_files(warehouse, landing, deliveries, options)
        backfill_marts(
            warehouse, batch_days[0], batch_days[-1], retention_through=date.max
        )
        pending_days = pending_days[len(batch_days) :]
    return reports
