"""Price tier assignment from a region's volume and its five thresholds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierfare.config import DEFAULT_TERMS, BillingTerms

THRESHOLD_COLUMNS = ("tier_1", "tier_2", "tier_3", "tier_4", "tier_5")


def assign_tier(volume: Column, thresholds: list[Column], terms: BillingTerms = DEFAULT_TERMS) -> Column:
    """Tier label for a volume.

    Below tier_1 is the existing rate; tier_k <= volume < tier_(k+1) is tier k
    for k = 1..4; everything else, including every case a missing threshold
    leaves undecided, is tier 5.  A comparison with a null threshold is false,
    so each band tests both of its bounds.
    """
    labels = terms.tier_labels
    expr = F.when(volume < thresholds[0], F.lit(labels[0]))
    for k in range(1, 5):
        expr = expr.when((volume >= thresholds[k - 1]) & (volume < thresholds[k]), F.lit(labels[k]))
    return expr.otherwise(F.lit(labels[5]))


def thresholds_missing(thresholds: list[Column]) -> Column:
    """True when any threshold is null."""
    out = thresholds[0].isNull()
    for t in thresholds[1:]:
        out = out | t.isNull()
    return out


def next_tier(tier: Column, terms: BillingTerms = DEFAULT_TERMS) -> Column:
    """The label after the given one, null at the top tier."""
    labels = terms.tier_labels
    expr = F.when(tier == labels[0], F.lit(labels[1]))
    for k in range(1, 5):
        expr = expr.when(tier == labels[k], F.lit(labels[k + 1]))
    return expr


def threshold_of(tier: Column, thresholds: list[Column], terms: BillingTerms = DEFAULT_TERMS) -> Column:
    """The threshold column where the given tier starts (tier_k for tier k)."""
    labels = terms.tier_labels
    expr = F.when(tier == labels[1], thresholds[0])
    for k in range(2, 6):
        expr = expr.when(tier == labels[k], thresholds[k - 1])
    return expr


def select_by_tier(tier: Column, choices: list[Column], terms: BillingTerms = DEFAULT_TERMS) -> Column:
    """Pick choices[k] for tier k (k = 0 is the existing rate)."""
    labels = terms.tier_labels
    expr = F.when(tier == labels[0], choices[0])
    for k in range(1, 6):
        expr = expr.when(tier == labels[k], choices[k])
    return expr
