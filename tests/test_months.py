"""Two small months made up for the tests, with their results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from tierfare.config import DEFAULT_TERMS
from tierfare.operators.current_state import STATE_COLUMNS
from tierfare.plans import closing, months
from tierfare.plans.accrual import accrued_charges
from tierfare.plans.corrections import correction_credit_notes, latest_corrections
from tierfare.plans.monthly import BillingRun
from tierfare.plans.rate_cards import exported_rate_card, lane_rate_changes, price_draft_rate_card
from tierfare.plans.reports import shipper_tier_exposure
from tierfare.sinks.published import publish_month, published_months, replace_table
from tierfare.sources.tables import BillingInputs

TYPES = {"legacy_shipper_id": "bigint", "billing_weight": "decimal(18,6)"} | dict.fromkeys(
    ("create_time", "delivery_date", "last_calculated_date"), "timestamp_ntz"
)
PARCELS = ", ".join(f"{c} {TYPES.get(c, 'string')}" for c in STATE_COLUMNS)
TIERS = "dest_island string, tier_1 bigint, tier_2 bigint, tier_3 bigint, tier_4 bigint, tier_5 bigint, contract_code string"
RATES = ("existing_rate", "tier_1_rate", "tier_2_rate", "tier_3_rate", "tier_4_rate", "tier_5_rate")
LANES = "lane_code string, ori_l2_name string, dest_l2_name string, region_grouping string, intra_island string, " + ", ".join(
    f"{r} string" for r in RATES
)


def parcel(tracking, weight, day, city="Beta", status="Completed", shipper=1, month=11, calculated=1, file="a.csv"):
    created = dt.datetime(2026, month, day, 12)
    return (tracking, shipper, status, Decimal(weight), "Hub", city, created, None, dt.datetime(2026, month, calculated), file)


def lane(code, destination, region, rates, origin="Hub", intra="No"):
    return (code, origin, destination, region, intra, *rates)


def run(spark, parcels, lanes, tiers=(("East", 3, 5, 100, 200, 300, "C"),), month="2026-11"):
    pairs = [("Beta", "East"), ("Gamma", "East"), (" beta", "EAST"), ("Delta", "West")]
    return BillingRun(
        BillingInputs(
            spark.createDataFrame(list(parcels), PARCELS),
            spark.createDataFrame(pairs, "l2_name string, region_group string"),
            spark.createDataFrame(list(tiers), TIERS),
            spark.createDataFrame(list(lanes), LANES),
            DEFAULT_TERMS.with_options(billing_month=month),
        )
    )


RATE_TEXTS = ("1,000", "900", "x", "700", "600", "500")
CARD = [lane("L1", "Beta", "East", RATE_TEXTS), lane("L2", "Gamma", "East", ("2,000", *RATE_TEXTS[1:]))]


@pytest.fixture(scope="module")
def new(spark):
    # three parcels counted in East: tier 1, so 900 a kilogram; the heaviest weight rounds all up to 9.3
    rows = [parcel("A", "2.0", 1), parcel("B", "1.5", 2, status="Returned to Sender"), parcel("C", "9.9", 20, city="Gamma")]
    return run(spark, rows, CARD)


@pytest.fixture(scope="module")
def old(spark):
    # two parcels in East: the existing rate
    rows = [parcel("A", "4.0", 1, month=10), parcel("Z", "1.0", 31, month=10)]
    return run(spark, rows, CARD, month="2026-10")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_double_billed(old, new):
    # 4 kg at 1,000 in October, 2 kg at 900 in November
    assert rows_of(months.double_billed(old, new)) == [("A", 1, 1, 4000, 1800)]


def test_charge_change_adds_up(old, new):
    (row,) = months.charge_change_by_region(old, new).collect()
    # October: 4 + 1 kg at 1,000; November: 2 + 2 + 9.9 kg at 900
    assert (row.old_lines, row.new_lines, row.old_weight, row.new_weight) == (2, 3, 5, Decimal("13.9"))
    assert (row.old_charge, row.new_charge, row.charge_change) == (5000, 12510, 7510)
    assert (row.volume_effect, round(row.weight_effect, 6), round(row.rate_effect, 6)) == (2500, 6400, -1390)


def test_forecast_scales_last_months_build_up(old, new):
    found = {r.day.day: (r.so_far, r.forecast, r.forecast_tier, r.final_tier) for r in months.month_end_tier_forecast(new, old).collect()}
    assert len(found) == 30
    # one of October's two parcels came on day 1, the other on its last day
    assert found[1] == (1, 2, "Existing Rate", "Tier 1 Rate")
    assert found[2] == (2, 4, "Tier 1 Rate", "Tier 1 Rate")
    assert found[29] == (3, 6, "Tier 2 Rate", "Tier 1 Rate")
    assert found[30] == (3, 3, "Tier 1 Rate", "Tier 1 Rate")


def test_forecast_without_a_month_before(spark, new):
    nothing = run(spark, [], CARD, month="2026-10")
    assert {(r.forecast, r.forecast_tier) for r in months.month_end_tier_forecast(new, nothing).collect()} == {(None, None)}


def test_dispute_counts_each_parcel_once_with_clean_spelling(spark):
    rows = [
        parcel("A", "1", 1, city="BETA "),
        parcel("B", "1", 1),
        parcel("B", "1", 1, calculated=2, city="Gamma"),
        parcel("B", "1", 1, calculated=3, city="Delta"),
        parcel(None, "1", 1),
    ]
    tiers = [("East", 2, 9, 9, 9, 9, "C"), ("West", 1, 9, 9, 9, 9, "C"), ("North", 1, 9, 9, 9, 9, "C")]
    assert rows_of(months.tier_dispute_check(run(spark, rows, CARD, tiers))) == [
        ("East", 2, "Tier 1 Rate", 1, "Existing Rate", True),
        ("North", 0, "Existing Rate", 0, "Existing Rate", False),
        ("West", 1, "Tier 1 Rate", 1, "Tier 1 Rate", False),
    ]


def test_exposure_to_the_next_tiers(new):
    # tier 2 of these lanes is unreadable; the existing rate is 1,000 to Beta and 2,000 to Gamma
    (row,) = rows_of(shipper_tier_exposure(new))
    assert row == (1, "East", "Tier 1 Rate", 3, 12510, None, 3, 400 + Decimal("9.9") * 1100, 0)


def test_credit_notes_keep_the_billed_tier_and_rate(spark, new):
    saved = [
        (1, 0, "A", "Returned to Sender", None, dt.datetime(2026, 11, 5)),
        (1, 1, "B", "Completed", Decimal("20"), dt.datetime(2026, 11, 5)),
        (2, 0, "C", "Completed", None, dt.datetime(2026, 11, 5)),  # changes nothing
        (2, 1, "A", "Lost", None, dt.datetime(2026, 10, 1)),  # older than the calculation
        (3, 0, "unknown", "Lost", None, dt.datetime(2026, 11, 5)),
    ]
    schema = "result_id bigint, row_index int, tracking_id string, order_granular_status string, billing_weight decimal(18,6), updated_at_ts timestamp_ntz"
    corrections = spark.createDataFrame(saved, schema)
    wanted = [("A", 1, 1800, 2250, 450), ("B", 1, 2250, 18000, 15750)]
    assert rows_of(correction_credit_notes(new, corrections)) == wanted
    assert rows_of(correction_credit_notes(new, corrections.union(corrections))) == wanted


def test_lane_rate_changes(spark):
    before = [lane("X1", "Beta", "East", ("1,000", "900", "800", "700", "600", "500")), lane("X2", "Gone", "East", ("5", *[""] * 5))]
    now = [
        lane("Y1", "Beta", "East", (" 1000 ", "950", "800", "bad", "600", "500")),
        lane("Y2", "Beta", "East", ("1,000", "900", "800", "", "600", "500")),
        lane("Y3", "New", "East", ("7", *[""] * 5)),
    ]
    assert rows_of(lane_rate_changes(spark.createDataFrame(before, LANES), spark.createDataFrame(now, LANES))) == [
        ("Hub", "Beta", "tier_1_rate", "changed", [900], [900, 950], None),
        ("Hub", "Beta", "tier_3_rate", "changed", [700], [], None),
        ("Hub", "Gone", "existing_rate", "dropped", [5], [], None),
        ("Hub", "New", "existing_rate", "added", [], [7], None),
    ]


def test_rate_card_under_a_title(spark):
    names = ["Ori L2 Name", "Lane Code", "Dest L2 Name", "Intra Island?", "Region Grouping for Vol Tier", "Existing Rate"]
    names += [*[f"Tier {k} Rate" for k in range(1, 6)], *"abcdefg", "Checked By", "Existing Rate"]
    lines = [
        "Rate Card,,", ",".join(names), 'Hub,L1,"Beta, ""North""",No, East ,"1,000",900,,"7', "", ",".join("," * 18) + ",8",
    ]
    table = spark.createDataFrame(list(enumerate(lines, 1)), "line_number bigint, line string")
    blank = ("",) * 11
    assert rows_of(exported_rate_card(table)) == [
        (3, "L1", "Hub", 'Beta, "North"', "1,000", "900", "", "7", "", "", " East ", "No"), (4, *blank), (5, *blank),
    ]
    with pytest.raises(ValueError, match="17"):
        exported_rate_card(spark.createDataFrame([(2, ",".join(names[:17]))], "line_number bigint, line string"))
    with pytest.raises(ValueError, match="Lane Code"):
        exported_rate_card(spark.createDataFrame([(2, ",".join(["x", "y", *names[2:]]))], "line_number bigint, line string"))


def test_each_file_adds_lines_and_changes_earlier_ones(spark):
    rows = [
        parcel("A", "2.0", 1),
        parcel("B", "2.4", 1),  # above the last full kilogram of its file, so not rounded yet
        parcel("C", "5.0", 2, file="b.csv"),  # lifts East to tier 1 and rounds B up to 3 kg
        parcel(None, "1.0", 3, city="Elsewhere", file="c.csv"),
    ]
    assert rows_of(accrued_charges(run(spark, rows, CARD))) == [
        ("a.csv", "East", 4400, 4400, 0),
        ("b.csv", "East", 9000, 4500, 100),
        ("c.csv", "East", 9000, 0, 0),
    ]
    assert rows_of(accrued_charges(run(spark, [], CARD))) == []


def test_draft_rate_card(spark, new):
    draft = [lane("", "", "", [""] * 6, origin="", intra=""), lane("D1", "Beta", "East", ("1,000", "800", *RATE_TEXTS[2:]))]
    # 2 kg and 2 kg returned to Beta at 900 or 800; 9.9 kg to Gamma, which the draft lacks
    assert rows_of(price_draft_rate_card(new, spark.createDataFrame(draft, LANES))) == [("East", 12960, 3600, -9360, 0, 1)]
    assert rows_of(price_draft_rate_card(new, new.inputs.lane_rates)) == [("East", 12960, 12960, 0, 0, 0)]


def test_late_parcels_move_to_their_month(spark):
    before = run(spark, [parcel("A", "2", 5, month=10), parcel("E", "1", 1, month=11)], CARD, month="2026-10")
    rows = [parcel("A", "2", 5, month=10), parcel("L", "1", 31, month=10), parcel(None, "3", 31, month=10), parcel("N", "1", 2)]
    # A stands in October already; L and the parcel without an id move there, and E moves to November
    assert rows_of(months.bill_by_creation_month(before, run(spark, rows, CARD))) == [
        ("2026-10", "East", 2, 2, ["Existing Rate"], ["Existing Rate"], 3000, 6000),
        ("2026-11", "East", 3, 2, ["Tier 1 Rate"], ["Existing Rate"], 6300, 2000),
    ]


def test_closing_keeps_each_parcel_once_in_its_corrected_state(spark):
    text = "file_name string, tracking_id string, last_calculated_date string, order_granular_status string, billing_weight decimal(18,6), legacy_shipper_id string, from_city string, l2_name string"
    cells = [
        ("b.csv", "A", "2026-11-02 00:00:00", "Completed", Decimal(4), "1", "Hub", "Beta"),
        ("b.csv", "B", "soon", "Completed", Decimal(1), "x1", "Hub", "Beta"),
    ]
    read = closing.ingested_lines(spark.createDataFrame(cells, text))
    extract = spark.createDataFrame([parcel("A", "2", 1), parcel(None, "1", 1), parcel(None, "1", 1)], PARCELS)
    lines = extract.select(*read.columns).unionByName(read)
    saved = [
        (1, 0, "A", "Lost", None, dt.datetime(2026, 11, 1)),  # older than A's last calculation
        (1, 1, "B", None, Decimal("7"), dt.datetime(2026, 1, 1)),  # later than no date at all
        (1, 2, "unknown", "Lost", None, dt.datetime(2026, 12, 1)),
    ]
    schema = "result_id bigint, row_index int, tracking_id string, order_granular_status string, billing_weight decimal(18,6), updated_at_ts timestamp_ntz"
    corrections = spark.createDataFrame(saved, schema)
    final = closing.final_lines(lines, latest_corrections(corrections))
    found = final.select("tracking_id", "order_granular_status", "billing_weight", "legacy_shipper_id", "extract_file").collect()
    kept = [(None, "Completed", 1, 1, "a.csv"), (None, "Completed", 1, 1, "a.csv"), ("A", "Completed", 4, 1, "b.csv"), ("B", "Completed", 7, None, "b.csv")]
    assert sorted(map(tuple, found), key=lambda r: r[0] or "") == kept
    again = closing.final_lines(lines.unionByName(read), latest_corrections(corrections.union(corrections)))
    assert again.exceptAll(final).isEmpty() and final.exceptAll(again).isEmpty()
    # two parcels count in East, so the existing rate of 1,000 holds: 1 + 1 + 4 kg, and 7 kg of no shipper
    closed = run(spark, [], CARD)
    closed = BillingRun(BillingInputs(final, closed.inputs.area_regions, closed.inputs.volume_tiers, closed.inputs.lane_rates))
    due = {r.legacy_shipper_id: tuple(r)[1:] for r in closing.amounts_due(final, closed.priced).collect()}
    assert due == {1: (3, 0, 6000), None: (1, 0, 7000)}


def test_published_months_are_replaced_one_at_a_time(spark, old, new, scratch_dir):
    table = "months_of_the_test"
    publish_month(new.rated, scratch_dir, "2026-11", table)
    publish_month(old.rated, scratch_dir, "2026-10", table)
    begun = spark.table(table).select("billing_month", "tracking_id")
    publish_month(new.rated, scratch_dir, "2026-11", table)
    stored = rows_of(spark.table(table).select("billing_month", "tracking_id"))
    assert stored == [("2026-10", "A"), ("2026-10", "Z"), ("2026-11", "A"), ("2026-11", "B"), ("2026-11", "C")]
    publish_month(new.rated.filter("tracking_id = 'A'"), scratch_dir, "2026-11", table)
    assert rows_of(begun) == stored  # a reader who has begun keeps the rows it began with
    assert rows_of(spark.table(table).select("billing_month", "tracking_id")) == stored[:3]
    assert published_months(spark, table) == ["2026-10", "2026-11"]


def test_a_table_can_be_replaced_from_itself(spark, scratch_dir):
    replace_table(spark.range(3), scratch_dir, "numbers_of_the_test")
    replace_table(spark.table("numbers_of_the_test").union(spark.range(3, 5)), scratch_dir, "numbers_of_the_test")
    assert [r.id for r in spark.table("numbers_of_the_test").orderBy("id").collect()] == [0, 1, 2, 3, 4]
