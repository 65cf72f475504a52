"""Rate cards: loading one as exported from its sheet, and comparing two."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfare.functions.csv_fields import sheet_cells
from tierfare.operators.lookups import RATE_COLUMNS, RATE_TEXT_COLUMNS, typed_lanes
from tierfare.plans.monthly import CHARGE_TYPE, BillingRun, billed_amount

# Sheet names of the lane columns, and what they are called here.
CARD_COLUMNS = {
    "Lane Code": "lane_code",
    "Ori L2 Name": "ori_l2_name",
    "Dest L2 Name": "dest_l2_name",
    "Existing Rate": "existing_rate",
    "Tier 1 Rate": "tier_1_rate",
    "Tier 2 Rate": "tier_2_rate",
    "Tier 3 Rate": "tier_3_rate",
    "Tier 4 Rate": "tier_4_rate",
    "Tier 5 Rate": "tier_5_rate",
    "Region Grouping for Vol Tier": "region_grouping",
    "Intra Island?": "intra_island",
}
CARD_WIDTH = 18  # columns of the card itself; notes follow


def exported_rate_card(lines: DataFrame, header_line: int = 2, width: int = CARD_WIDTH) -> DataFrame:
    """The lanes of a sheet whose column names stand under a title; one row per later line, blank ones too.

    Columns are found by name among the first `width`, wherever they stand.
    Cells stay text as written, and blank or missing ones are ''.  A sheet
    with fewer columns, or without one of the names, is an error.
    """
    header = lines.filter(F.col("line_number") == header_line).select(sheet_cells(F.col("line")).alias("names")).first()
    names = header.names if header else []
    if len(names) < width:
        raise ValueError(f"the rate card has {len(names)} columns on line {header_line}, {width} are needed")
    missing = [name for name in CARD_COLUMNS if name not in names[:width]]
    if missing:
        raise ValueError(f"the first {width} columns of the rate card lack {missing}")
    cells = lines.filter(F.col("line_number") > header_line).select("line_number", sheet_cells(F.col("line")).alias("cells"))

    def cell(name: str) -> Column:
        return F.coalesce(F.get("cells", F.lit(names.index(name))), F.lit(""))

    return cells.select("line_number", *[cell(name).alias(column) for name, column in CARD_COLUMNS.items()])


def lane_rate_changes(old_card: DataFrame, new_card: DataFrame) -> DataFrame:
    """Rates that differ between two cards, per lane and tier; lanes are the same when both cities are.

    A card may list a lane more than once, so sets of rates are compared.
    """

    def rates(card: DataFrame, is_new: bool) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(n).alias("rate_name"), F.col(c).alias("rate")) for n, c in zip(RATE_TEXT_COLUMNS, RATE_COLUMNS)])
        lanes = typed_lanes(card).select("origin", "destination", F.inline(cells))
        return lanes.select("*", F.lit(is_new).alias("new"))

    def listed(new: Column) -> Column:
        return F.array_sort(F.collect_set(F.when(new, F.col("rate"))))

    lanes = rates(old_card, False).unionByName(rates(new_card, True))
    both = lanes.groupBy(F.col("origin").alias("ori_l2_name"), F.col("destination").alias("dest_l2_name"), "rate_name").agg(
        listed(~F.col("new")).alias("old_rates"),
        listed(F.col("new")).alias("new_rates"),
        F.min("new").alias("_added"),
        (~F.max("new")).alias("_dropped"),
    )
    one_each = (F.size("old_rates") == 1) & (F.size("new_rates") == 1)
    return both.filter(F.col("old_rates") != F.col("new_rates")).select(
        "ori_l2_name",
        "dest_l2_name",
        "rate_name",
        F.when(F.col("_added"), "added").when(F.col("_dropped"), "dropped").otherwise("changed").alias("kind"),
        "old_rates",
        "new_rates",
        F.when(one_each, F.get("new_rates", F.lit(0)) - F.get("old_rates", F.lit(0))).alias("rate_change"),
    )


def price_draft_rate_card(run: BillingRun, card: DataFrame) -> DataFrame:
    """Per volume region: what the month costs under its own rate card and under a draft of another.

    Volumes and tiers are the month's own in both.  Blank rows of the draft are no lanes.
    """
    lanes = card.select(*CARD_COLUMNS.values()).filter(F.concat(*CARD_COLUMNS.values()) != "")
    draft = BillingRun(replace(run.inputs, lane_rates=lanes), run.terms)
    draft.stats = run.stats  # counted once: the rate card does not change them

    def totals(priced: DataFrame, own: str, other: str) -> DataFrame:
        sums = priced.groupBy("volume_region").agg(
            F.sum(billed_amount()).cast(CHARGE_TYPE).alias(f"{own}amount"), F.count("reject_reason").alias(f"{own}unpriced")
        )
        return sums.withColumns({f"{other}amount": F.lit(0).cast(CHARGE_TYPE), f"{other}unpriced": F.lit(0).cast("bigint")})

    both = totals(run.priced, "", "draft_").unionByName(totals(draft.priced, "draft_", "")).groupBy("volume_region")
    out = both.agg(*[F.sum(c).alias(c) for c in ("amount", "draft_amount", "unpriced", "draft_unpriced")])
    amount, draft_amount = [F.col(c).cast(CHARGE_TYPE) for c in ("amount", "draft_amount")]
    difference = (draft_amount - amount).cast(CHARGE_TYPE).alias("difference")
    return out.select("volume_region", amount.alias("amount"), draft_amount.alias("draft_amount"), difference, "unpriced", "draft_unpriced")
