"""Exact monetary arithmetic. Arguments are column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schemas import AMOUNT_TYPE, TOTAL_TYPE


def sum_or_zero(amount: str, condition: str = "true") -> Column:
    """Sum `amount` over the rows matching `condition`, treating nulls as 0 and returning 0 if no rows match."""
    return F.expr(
        f"cast(coalesce(sum(if({condition}, {amount}, NULL)), 0) AS {TOTAL_TYPE})"
    )


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is not positive."""
    return F.expr(
        f"if({denominator} > 0, double({numerator}) / double({denominator}), NULL)"
    )


def unit_price_cents(amount: str, quantity: str) -> Column:
    """Compute the unit price in integer cents, rounding half up. The amount and quantity must be positive.

    Integer division is exact, cannot overflow and is much cheaper per row than decimal division.
    """
    return F.expr(f"((bigint({amount} * 100) * 2) div {quantity} + 1) div 2")


def from_cents(cents: str) -> Column:
    """Convert integer cents to a decimal amount."""
    return F.expr(f"cast({cents} * 0.01 AS {AMOUNT_TYPE})")
