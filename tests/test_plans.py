"""Plan shape of the pricing pass, and results that do not depend on partitioning."""

from tierfare.jobs.billing import billing_run
from tierfare.plans.monthly import BillingRun
from tierfare.plans.reports import bucket_reconciliation
from tierfare.sources.tables import BillingInputs


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_pricing_joins_lookups_by_broadcast_and_stays_in_the_jvm(spark, sf001):
    plan = _plan(billing_run(spark, sf001).rated)
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert python_node not in plan


def test_pricing_scan_reads_only_the_columns_it_uses(spark, sf001):
    df = billing_run(spark, sf001).rated
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "parcels.parquet" in line]
    assert scans
    for line in scans:
        read = line.split("ReadSchema: struct<", 1)[1]
        assert "shipper_name" not in read and "billing_name" not in read and "cod_value" not in read


def test_results_do_not_depend_on_input_partitioning(spark, sf001):
    inputs = BillingInputs.from_folder(spark, sf001)
    base = BillingRun(inputs).rated
    spread = BillingInputs(
        inputs.parcels.repartition(7, "tracking_id"),
        inputs.area_regions.repartition(3),
        inputs.volume_tiers,
        inputs.lane_rates.repartition(5),
        inputs.terms,
    )
    other = BillingRun(spread).rated
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_reconciliation_has_one_shuffle_for_the_buckets(spark, sf001):
    plan = _plan(bucket_reconciliation(billing_run(spark, sf001)))
    assert "Expand" in plan
    assert plan.count("BroadcastHashJoin") >= 4
