"""Which lines are returns, and which returns carry the surcharge."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierfare.config import DEFAULT_TERMS, BillingTerms


def is_return(status: Column, terms: BillingTerms = DEFAULT_TERMS) -> Column:
    """Status is exactly the return status (case and spaces count); false for a null status."""
    return status.eqNullSafe(F.lit(terms.return_status))


def is_return_spelled_any_way(status: Column, terms: BillingTerms = DEFAULT_TERMS) -> Column:
    """Status reads as the return status once trimmed and lower-cased."""
    return F.coalesce(F.lower(F.trim(status)) == terms.return_status.lower(), F.lit(False))


def qualifies_for_surcharge(status: Column, intra_flag: Column, terms: BillingTerms = DEFAULT_TERMS) -> Column:
    """An exact return on a lane whose intra-island flag is exactly the surcharge flag; never null."""
    return is_return(status, terms) & intra_flag.eqNullSafe(F.lit(terms.surcharge_flag))


def not_qualifying(status: Column, intra_flag: Column, terms: BillingTerms = DEFAULT_TERMS) -> Column:
    """The exact complement of qualifies_for_surcharge, lines with nulls included."""
    return ~qualifies_for_surcharge(status, intra_flag, terms)
