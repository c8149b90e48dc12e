"""Compute running totals and exact quantiles without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup

# Log-scale bands per power of two: about 8,000 bands cover all 64-bit numbers, each about 1% wide.
_BANDS_PER_DOUBLING = 64


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight_column: str
) -> DataFrame:
    """Add `running_total`, the inclusive cumulative sum of `weight_column` per group in ascending order, and `group_total`.

    The first `order_by` column must be numeric; it is used to bucket rows into narrow log-scale bands. One window
    accumulates totals across a group's bands, whose number is bounded, and another accumulates within each band.
    """
    value_expr = f"double({order_by[0]})"
    banded = df.withColumn(
        "band",
        F.expr(
            f"int(sign({value_expr}) * log2(1 + abs({value_expr})) * {_BANDS_PER_DOUBLING})"
        ),
    )
    group_window = Window.partitionBy(*keys)
    band_totals = (
        banded.groupBy(*keys, "band")
        .agg(F.sum(weight_column).alias("band_total"))
        .select(
            *keys,
            "band",
            (
                F.sum("band_total").over(group_window.orderBy("band"))
                - F.col("band_total")
            ).alias("lower_bands"),
            F.sum("band_total").over(group_window).alias("group_total"),
        )
    )
    band_window = (
        Window.partitionBy(*keys, "band")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookup(banded, band_totals, [*keys, "band"])
        .withColumn(
            "running_total",
            F.col("lower_bands") + F.sum(weight_column).over(band_window),
        )
        .drop("band", "lower_bands")
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Compute exact quantiles, returning one row per group and one column per entry in `probabilities`.

    The quantile for probability p is the smallest value with at least a fraction p of the rows at or below it.
    Rows are pre-aggregated to a count per distinct value. `value_column` must not contain nulls.
    """
    value_counts = df.groupBy(*keys, value_column).agg(F.expr("count(*) AS value_rows"))
    quantile_exprs = (
        f"min(if(running_total * {probability.denominator} >= group_total * {probability.numerator}, {value_column}, NULL)) AS {name}"
        for name, probability in probabilities.items()
    )
    return (
        running_total(value_counts, keys, [value_column], "value_rows")
        .groupBy(*keys)
        .agg(*map(F.expr, quantile_exprs))
    )
