"""Contract terms and run options.

The defaults are the terms of the volume-discount contract the billing runs
under.  Everything that changes between contracts (region list, tier labels,
tolerances, surcharge, file cap) lives here so that the jobs stay generic.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal

# Price tier labels, lowest volume first: the existing (undiscounted) rate,
# then tiers 1 to 5.  Each label names the rate column it selects.
TIER_LABELS = (
    "Existing Rate",
    "Tier 1 Rate",
    "Tier 2 Rate",
    "Tier 3 Rate",
    "Tier 4 Rate",
    "Tier 5 Rate",
)

# Regions that get their own export folder, in contract order.
EXPORT_REGIONS = (
    "Capital Metro",
    "West Ridge",
    "Central Basin",
    "East Delta",
    "Lotus Isle",
    "Amber Coast",
    "Teak Frontier",
    "Orchid Bay",
    "Spice Chain",
    "Reef Arc",
    "Highland Reach",
)

# The standard header of a finance extract CSV file, in column order.
STANDARD_EXTRACT_HEADER = (
    "Legacy Shipper ID",
    "Shipper Name",
    "Billing Name",
    "Tracking ID",
    "Shipper Order Ref",
    "Order Granular Status",
    "Customer Name",
    "Delivery Type Name",
    "Delivery Type ID",
    "Service Type",
    "Service Level",
    "Parcel Size ID",
    "Billing Weight",
    "Create Time",
    "Delivery Date",
    "From City",
    "From Billing Zone",
    "Origin Hub",
    "L1 Name",
    "L2 Name",
    "L3 Name",
    "To Postcode",
    "To Billing Zone",
    "Destination Hub",
    "Delivery Fee",
    "COD Value",
    "COD Fee",
    "Insured Value",
    "Insurance Fee",
    "RTS Fee",
    "Handling Fee",
    "Total",
    "Script ID",
    "Script Version",
    "Last Calculated Date",
    "Billing Month",
)

# Cell texts that a finance extract uses for a missing value.
NULL_TOKENS = ("", "NA", "null", "N/A")

# Export bucket names that are not regions.
BUCKET_BLANK = "blank"
BUCKET_UNLISTED = "unlisted"
BUCKET_REJECTED = "rejected"
BUCKET_TOTAL = "total"

# Reasons a parcel line cannot be priced, in the order they are tested.
REJECT_NO_LANE = "no_lane"
REJECT_NO_TIER = "no_tier"
REJECT_BAD_RATE = "bad_rate"


def snake_case(header: str) -> str:
    """Column name used inside the engine for a source header."""
    out = []
    for ch in header.strip().lower():
        out.append(ch if ch.isalnum() else "_")
    name = "".join(out)
    while "__" in name:
        name = name.replace("__", "_")
    return name.strip("_")


@dataclass(frozen=True)
class BillingTerms:
    """Terms of one billing contract and the options of a run.

    tolerance and min_weight define weight rounding: a weight w bills as
    max(min_weight, ceil(w - tolerance)).  With top_band='keep' the band
    above floor(max weight) + tolerance keeps its raw weight, as the
    monthly run always did; top_band='round' rounds every weight.
    """

    tier_labels: tuple[str, ...] = TIER_LABELS
    tolerance: Decimal = Decimal("0.3")
    min_weight: Decimal = Decimal("1")
    return_status: str = "Returned to Sender"
    surcharge_flag: str = "No"
    return_multiplier: Decimal = Decimal("1.25")
    export_regions: tuple[str, ...] = EXPORT_REGIONS
    file_cap: int = 500_000
    top_band: str = "keep"
    # fail before pricing when a lookup key matches more than one row
    validate_keys: bool = False
    null_tokens: tuple[str, ...] = NULL_TOKENS
    standard_header: tuple[str, ...] = STANDARD_EXTRACT_HEADER
    kept_columns: int = 36
    billing_month: str = "2026-11"
    # Largest lookup table (rows) that is shipped to every task by broadcast.
    broadcast_row_limit: int = 1_000_000

    def with_options(self, **changes) -> "BillingTerms":
        return replace(self, **changes)

    @property
    def bucket_names(self) -> tuple[str, ...]:
        """Every export bucket, listed regions first, zeros included."""
        regions = tuple(r.replace(" ", "_") for r in self.export_regions)
        return regions + (BUCKET_BLANK, BUCKET_UNLISTED, BUCKET_REJECTED)

    @property
    def month_before(self) -> str:
        year, month = (int(x) for x in self.billing_month.split("-"))
        return f"{year - 1:04d}-12" if month == 1 else f"{year:04d}-{month - 1:02d}"

    @property
    def month_bounds(self) -> tuple[str, str]:
        """Start (inclusive) and end (exclusive) of the billing month."""
        year, month = (int(x) for x in self.billing_month.split("-"))
        nxt = (year + 1, 1) if month == 12 else (year, month + 1)
        return (f"{year:04d}-{month:02d}-01 00:00:00", f"{nxt[0]:04d}-{nxt[1]:02d}-01 00:00:00")


DEFAULT_TERMS = BillingTerms()
