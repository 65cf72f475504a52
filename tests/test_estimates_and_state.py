"""Estimates within their bounds, exact samples and chunks, and an idempotent current-state merge."""

import math

from pyspark.sql import functions as F
from tierfare.operators.current_state import current_rows, current_state, merge_current_state
from tierfare.operators.stored_state import merge_corrections, merge_into_state, stored_state
from tierfare.plans import regions
from tierfare.plans.corrections import corrected_states
from tierfare.plans.parcel_checks import heavy_hitter_shippers
from tierfare.sources.tables import BillingInputs


def test_distinct_estimate_bounds(spark, sf001):
    inputs = BillingInputs.from_folder(spark, sf001)
    est = {r.region: r.distinct_estimate for r in regions.approx_distinct_parcels_by_region(inputs).collect()}
    exact = {r.region: r.distinct_tracking for r in regions.region_volume(inputs).collect()}
    assert set(est) == set(exact)
    for region, n in exact.items():
        if n < 100:
            assert est[region] == n
        else:
            assert abs(est[region] - n) <= 0.05 * n


def test_quantile_positions(spark, sf001):
    inputs = BillingInputs.from_folder(spark, sf001)
    rows = regions.regioned(inputs).filter(F.col("region").isNotNull() & F.col("billing_weight").isNotNull())
    weights = {}
    for r in rows.select("region", "billing_weight").collect():
        weights.setdefault(r.region, []).append(r.billing_weight)
    for r in regions.approx_weight_quantiles_by_region(inputs).collect():
        ws = sorted(weights[r.region])
        n = len(ws)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, w in enumerate(ws) if w == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_heavy_hitters(spark, sf001):
    parcels = BillingInputs.from_folder(spark, sf001).parcels
    n = parcels.count()
    exact = {r.legacy_shipper_id: r["count"] for r in parcels.groupBy("legacy_shipper_id").count().collect()}
    got = {r.legacy_shipper_id: r.lines_estimate for r in heavy_hitter_shippers(parcels).collect()}
    for shipper, lines in exact.items():
        if lines >= 0.01 * n:
            assert shipper in got
        if lines < 0.009 * n:
            assert shipper not in got
    for shipper, est in got.items():
        assert exact[shipper] - 0.001 * n <= est <= exact[shipper]


def test_current_state_merge_is_order_free_and_idempotent(spark, sf001):
    parcels = BillingInputs.from_folder(spark, sf001).parcels
    files = [r[0] for r in parcels.select("extract_file").distinct().orderBy("extract_file").collect()]
    state = None
    for f in files:
        state = merge_current_state(state, parcels.filter(F.col("extract_file") == f))
    state = merge_current_state(state, parcels.filter(F.col("extract_file") == files[0]))
    one_by_one = current_rows(state)
    at_once = current_state(parcels)
    assert one_by_one.exceptAll(at_once).count() == 0
    assert at_once.exceptAll(one_by_one).count() == 0


def test_files_and_corrections_merge_into_one_stored_table(spark, sf0001, scratch_dir):
    # made up for the test: a parcel that the extract lacks, and an older correction that arrives late
    parcels = BillingInputs.from_folder(spark, sf0001).parcels
    known = parcels.filter("tracking_id is not null").first().tracking_id

    def correction(tracking, status, day, result):
        return spark.sql(
            f"SELECT '{tracking}' AS tracking_id, struct('{status}' AS order_granular_status, CAST(NULL AS DECIMAL(18,6)) AS billing_weight,"
            f" TIMESTAMP_NTZ '2027-01-0{day} 00:00:00' AS updated_at_ts, {result}L AS result_id, 0 AS row_index) AS correction"
        )

    table = "state_of_the_test"
    files = [r[0] for r in parcels.select("extract_file").distinct().collect()]
    merge_into_state(parcels.filter(F.col("extract_file") == files[0]), scratch_dir, table)
    merge_into_state(parcels, scratch_dir, table)
    unknown = merge_corrections(correction(known, "Lost", 2, 1).union(correction("nowhere", "Lost", 2, 1)), scratch_dir, table)
    assert [r.tracking_id for r in unknown.collect()] == ["nowhere"]
    before = corrected_states(stored_state(spark, table)).collect()
    merge_corrections(correction(known, "Completed", 1, 9), scratch_dir, table)
    merge_into_state(parcels, scratch_dir, table)
    after = corrected_states(stored_state(spark, table)).collect()
    assert sorted(map(repr, before)) == sorted(map(repr, after))
    assert len(after) == parcels.select("tracking_id").filter("tracking_id is not null").distinct().count()
    assert [r.order_granular_status for r in after if r.source == "correction"] == ["Lost"]
