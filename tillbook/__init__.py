"""A retail sales warehouse on Spark that builds a star schema, a retention mart and analytics from CSV feeds."""

from tillbook.plans.daily import catch_up, run_day
from tillbook.plans.load import LoadOptions, load_staging
from tillbook.plans.marts import backfill_marts, refresh_marts
from tillbook.session import get_session
from tillbook.sources.landing import BadFileError, LandingFolder
from tillbook.sources.warehouse import Warehouse

__all__ = [
    "BadFileError",
    "LandingFolder",
    "LoadOptions",
    "Warehouse",
    "backfill_marts",
    "catch_up",
    "get_session",
    "load_staging",
    "refresh_marts",
    "run_day",
]
