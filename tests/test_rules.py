"""Pricing rules on small hand-built tables: weights, tiers, rates and the ten-line golden month."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tierfare.config import DEFAULT_TERMS
from tierfare.functions.rates import parse_rate
from tierfare.functions.tiers import assign_tier
from tierfare.functions.weights import band_floor, billable_weight
from tierfare.plans.monthly import BillingRun
from tierfare.plans.reports import bucket_reconciliation
from tierfare.sources.tables import BillingInputs

D = Decimal


def _weights(spark, values, mode):
    df = spark.createDataFrame([(None if v is None else D(str(v)),) for v in values], "w decimal(18,6)")
    floor_col = band_floor(df.agg(F.max("w")).scalar())
    terms = DEFAULT_TERMS.with_options(top_band=mode)
    out = df.select(billable_weight(F.col("w"), floor_col, terms).alias("b")).collect()
    return [None if r.b is None else float(r.b) for r in out]


@pytest.mark.parametrize(
    "batch, keep, rounded",
    [
        ([-1, 0, 0.3, 1.3, 1.3004, 2.3], [1, 1, 1, 1, 2, 2], [1, 1, 1, 1, 2, 2]),
        ([5.3, 5.31, 5.7], [5, 5.31, 5.7], [5, 6, 6]),
        ([5.31, 5.7, 6], [6, 6, 6], [6, 6, 6]),
        ([0.2, 0.9], [0.2, 0.9], [1, 1]),
        ([None, 0.5, 1.9], [None, 1, 1.9], [None, 1, 2]),
    ],
)
def test_weight_rounding(spark, batch, keep, rounded):
    assert _weights(spark, batch, "keep") == keep
    assert _weights(spark, batch, "round") == rounded


@pytest.mark.parametrize(
    "thresholds, volumes, tiers",
    [
        ((10, 20, 30, 40, 50), [0, 9, 10, 19, 20, 30, 49, 50], [0, 0, 1, 1, 2, 3, 4, 5]),
        ((None, 20, 30, 40, 50), [5, 25], [5, 2]),
        ((10, 20, None, None, None), [15, 25], [1, 5]),
        ((None, None, None, None, None), [1], [5]),
    ],
)
def test_tier_rule(spark, thresholds, volumes, tiers):
    rows = [(v, *thresholds) for v in volumes]
    df = spark.createDataFrame(rows, "v bigint, t1 bigint, t2 bigint, t3 bigint, t4 bigint, t5 bigint")
    got = df.select(assign_tier(F.col("v"), [F.col(f"t{i}") for i in range(1, 6)]).alias("tier")).collect()
    assert [r.tier for r in got] == [DEFAULT_TERMS.tier_labels[t] for t in tiers]


def test_rate_text(spark):
    texts = ["12,500", " 900 ", "-5", "", "1,200.50", "12.500", "Rp 900", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.r for r in df.select(parse_rate(F.col("t")).alias("r")).collect()]
    assert got == [12500, 900, -5, None, None, None, None, None]


PARCEL_SCHEMA = (
    "tracking_id string, order_granular_status string, billing_weight decimal(18,6), from_city string, "
    "l2_name string, extract_file string, last_calculated_date timestamp_ntz, legacy_shipper_id bigint"
)
LANE_SCHEMA = (
    "lane_code string, ori_l2_name string, dest_l2_name string, existing_rate string, tier_1_rate string, "
    "tier_2_rate string, tier_3_rate string, tier_4_rate string, tier_5_rate string, region_grouping string, "
    "intra_island string"
)


def golden_inputs(spark):
    """A ten-line month, made up for the test, with every rule exercised once."""
    t = datetime(2026, 11, 30)
    lines = [
        ("T1", "Completed", "0.2", "Hub", "Alpha"),
        ("T2", "Returned to Sender", "1.3", "Hub", "Alpha"),
        ("T3", "Completed", "1.31", "Hub", "Alpha"),
        ("T3", "Completed", "2.3", "Hub", "Alpha"),
        (None, "Completed", "1.0", "Hub", "Alpha"),
        ("T5", "Returned to Sender", "2.31", "Hub", "Beta"),
        ("T6", None, "3.0", "Port", "Beta"),
        ("T7", "Completed", "5.7", "Hub", "Gamma"),
        ("T8", "Returned to Sender", "5.3", "Hub", "Delta"),
        ("T9", "Completed", None, "Hub", "Omega"),
    ]
    parcels = spark.createDataFrame(
        [(a, b, None if w is None else D(w), o, d, "f1.csv", t, 1) for a, b, w, o, d in lines], PARCEL_SCHEMA
    )
    areas = spark.createDataFrame(
        [("Alpha", "North"), ("Alpha", "North"), ("Beta", "South"), ("Gamma", "Far"), ("Delta", "Isle")],
        "l2_name string, region_group string",
    )
    tiers = spark.createDataFrame(
        [("North", 2, 4, 6, 8, 10, "C1"), ("South", 5, 10, 15, 20, 25, "C2"), ("Isle", 1, 2, 3, 4, 5, "C3")],
        "dest_island string, tier_1 bigint, tier_2 bigint, tier_3 bigint, tier_4 bigint, tier_5 bigint, "
        "contract_code string",
    )

    def lane(code, o, d, base, step, region, flag):
        rates = [f"{base - step * k:,}" for k in range(6)]
        return (code, o, d, *rates, region, flag)

    lanes = spark.createDataFrame(
        [
            lane("L1", "Hub", "Alpha", 10000, 500, "North", "Yes"),
            lane("L2", "Hub", "Beta", 20000, 1000, "South", "No"),
            ("L3", "Port", "Beta", "24,000", "23,000", "22,000", "21,000", "20,000", "19,000", "North", "No"),
            lane("L4", "Hub", "Gamma", 30000, 1000, "Far", "No"),
            ("L5", "Hub", "Delta", "40,000", "39,000", "38,000", "37,000", "36,000", "35,000", "Isle", ""),
            ("L6", "Hub", "Omega", "12,000", "11,500", "11,000", "10,500", "10,000", "9,500", "North", "Yes"),
        ],
        LANE_SCHEMA,
    )
    terms = DEFAULT_TERMS.with_options(export_regions=("North", "South"))
    return BillingInputs(parcels, areas, tiers, lanes, terms)


def test_golden_month(spark):
    run = BillingRun(golden_inputs(spark))
    report = {r.region: (r.volume, r.tier) for r in run.tier_report.collect()}
    assert report == {
        "Far": (1, "Tier 5 Rate"),
        "Isle": (1, "Tier 1 Rate"),
        "North": (4, "Tier 2 Rate"),
        "South": (2, "Existing Rate"),
    }
    rated = run.rated.orderBy("tracking_id", "billing_weight").collect()
    got = [
        (r.tracking_id, r.rate, r.billable_weight, r.base_charge, r.return_charge, r.bucket, r.reject_reason)
        for r in rated
    ]
    N = None
    expected = [
        (N, 9000, D(1), D(9000), N, "North", N),
        ("T1", 9000, D(1), D(9000), N, "North", N),
        ("T2", 9000, D(1), D(9000), N, "North", N),
        ("T3", 9000, D(2), D(18000), N, "North", N),
        ("T3", 9000, D(2), D(18000), N, "North", N),
        ("T5", 20000, D(3), D(60000), D(75000), "South", N),
        ("T6", 22000, D(3), D(66000), N, "North", N),
        ("T7", 25000, D("5.7"), D(142500), N, "blank", N),
        ("T8", 39000, D(5), D(195000), N, "unlisted", N),
        ("T9", 11000, N, N, N, "North", N),
    ]
    assert [tuple(x if not isinstance(x, Decimal) else x.normalize() for x in g) for g in got] == [
        tuple(x if not isinstance(x, Decimal) else x.normalize() for x in e) for e in expected
    ]
    assert sum(r.base_charge or 0 for r in rated) == D(526500)


def test_golden_month_round_top(spark):
    inputs = golden_inputs(spark)
    inputs.terms = inputs.terms.with_options(top_band="round")
    run = BillingRun(inputs)
    t7 = run.rated.filter(F.col("tracking_id") == "T7").collect()[0]
    assert t7.billable_weight == D(6) and t7.base_charge == D(150000)


def test_buckets_add_up_to_total(spark, sf001):
    run = BillingRun(BillingInputs.from_folder(spark, sf001))
    rows = {r.bucket: r for r in bucket_reconciliation(run).collect()}
    total = rows.pop("total")
    assert len(rows) == len(DEFAULT_TERMS.bucket_names)
    assert sum(r.rows for r in rows.values()) == total.rows == run.rated.count()
    assert sum(r.billed or 0 for r in rows.values()) == total.billed


def test_round_top_laws(spark, sf001):
    from tierfare.jobs.billing import rated_parcels_round_top

    df = rated_parcels_round_top(spark, sf001).filter(F.col("billing_weight").isNotNull())
    bad = df.filter((F.col("billable_weight") < 1) | (F.col("billable_weight") != F.floor("billable_weight")))
    assert bad.count() == 0
    pairs = df.select("billing_weight", "billable_weight").distinct().orderBy("billing_weight").collect()
    values = [p.billable_weight for p in pairs]
    assert values == sorted(values)


def test_return_predicates_split_every_line(spark):
    from tierfare.functions.returns import not_qualifying, qualifies_for_surcharge

    # made-up statuses and flags, nulls and stray spellings included
    rows = [
        ("Returned to Sender", "No"),
        ("Returned to Sender", "Yes"),
        ("Returned to Sender", ""),
        ("Returned to Sender", None),
        ("returned to sender", "No"),
        ("Returned to Sender ", "No"),
        (None, "No"),
        ("Completed", "NO "),
    ]
    df = spark.createDataFrame(rows, "s string, f string")
    q = df.filter(qualifies_for_surcharge(F.col("s"), F.col("f")))
    n = df.filter(not_qualifying(F.col("s"), F.col("f")))
    assert q.count() == 1 and n.count() == len(rows) - 1
    assert q.unionByName(n).exceptAll(df).count() == 0


def test_fold_text(spark):
    from tierfare.functions.text import fold_text

    # made-up spellings of one city: case, doubled, edge, tab and no-break spaces
    names = ["Port Kokama", "PORT KOKAMA", " Port  Kokama ", "Port\tKokama", "Port Kokama", "Port　Kokama"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert {r.f for r in df.select(fold_text(F.col("n")).alias("f")).collect()} == {"port kokama"}


def test_validation_stops_the_run_on_duplicate_keys(spark, sf001):
    from tierfare.plans.lanes import DuplicateLookupKeys

    inputs = BillingInputs.from_folder(spark, sf001, DEFAULT_TERMS.with_options(validate_keys=True))
    with pytest.raises(DuplicateLookupKeys):
        BillingRun(inputs).priced


def test_unique_lookups_keep_one_rated_row_per_line(spark, sf001):
    inputs = BillingInputs.from_folder(spark, sf001)
    areas = inputs.area_regions.dropDuplicates(["l2_name"])
    tiers = inputs.volume_tiers.dropDuplicates(["dest_island"])
    lanes = inputs.lane_rates.dropDuplicates(["ori_l2_name", "dest_l2_name"])
    unique = BillingInputs(inputs.parcels, areas, tiers, lanes, inputs.terms.with_options(validate_keys=True))
    assert BillingRun(unique).rated.count() == inputs.parcels.count()


def test_round_top_is_idempotent(spark):
    from tierfare.functions.weights import rounded_weight

    weights = [None, "-2", "0", "0.3", "1.3", "1.3004", "2.7", "5.31", "95.7", "100.3"]
    df = spark.createDataFrame([(None if w is None else D(w),) for w in weights], "w decimal(18,6)")
    once = df.select(rounded_weight(F.col("w")).alias("w"))
    twice = once.select(rounded_weight(F.col("w")).alias("w"))
    assert [r.w for r in once.collect()] == [r.w for r in twice.collect()]
