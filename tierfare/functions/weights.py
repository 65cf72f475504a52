"""Billable weight rounding.

A weight w bills as max(min_weight, ceil(w - tolerance)): up to 1.3 bills as
1 and (n - 0.7, n + 0.3] bills as n.  The monthly run only rounds weights up
to floor(max weight) + tolerance; heavier weights in the batch's top band keep
their raw value, and nothing is rounded when the heaviest weight is below 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierfare.config import DEFAULT_TERMS, BillingTerms

WEIGHT_TYPE = "decimal(18,6)"


def rounded_weight(weight: Column, terms: BillingTerms = DEFAULT_TERMS) -> Column:
    """max(min_weight, ceil(w - tolerance)) for every non-null weight."""
    stepped = F.ceil(weight - F.lit(terms.tolerance))
    return (
        F.when(weight.isNull(), F.lit(None))
        .otherwise(F.greatest(F.lit(terms.min_weight), stepped))
        .cast(WEIGHT_TYPE)
    )


def band_floor(max_weight: Column) -> Column:
    """Integer part of the batch's largest weight, rounded toward zero."""
    return F.when(max_weight.isNull(), F.lit(None)).otherwise(
        F.when(max_weight >= 0, F.floor(max_weight)).otherwise(F.ceil(max_weight))
    ).cast("bigint")


def rounding_limit(floor_col: Column, terms: BillingTerms = DEFAULT_TERMS) -> Column:
    """Largest weight that is rounded: band_floor + tolerance, null below 1."""
    return F.when(floor_col >= 1, floor_col.cast(WEIGHT_TYPE) + F.lit(terms.tolerance)).cast(WEIGHT_TYPE)


def billable_weight(weight: Column, floor_col: Column, terms: BillingTerms = DEFAULT_TERMS) -> Column:
    """Weight the parcel is billed at under the run's top_band option."""
    if terms.top_band == "round":
        return rounded_weight(weight, terms)
    if terms.top_band != "keep":
        raise ValueError(f"top_band must be 'keep' or 'round', not {terms.top_band!r}")
    limit = rounding_limit(floor_col, terms)
    return (
        F.when(weight.isNull(), F.lit(None).cast(WEIGHT_TYPE))
        .when(limit.isNotNull() & (weight <= limit), rounded_weight(weight, terms))
        .otherwise(weight.cast(WEIGHT_TYPE))
    )
