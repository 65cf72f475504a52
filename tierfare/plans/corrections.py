"""Status and weight corrections from saved query results.

A correction is the newest saved row per tracking id (latest updated_at,
then greater result_id, then row_index).  It wins over the extract's current
state only when it is newer than the parcel's last calculation, and it only
fills the fields it carries.  The current state's last_calculated_date is
kept, so applying the same results again picks the same corrections and
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfare.functions.weights import billable_weight
from tierfare.operators.current_state import current_state
from tierfare.plans.monthly import CHARGE_TYPE, BillingRun, billed_amount, with_charges
from tierfare.sources.tables import checked_broadcast


def latest_corrections(saved_rows: DataFrame) -> DataFrame:
    """The newest saved row per tracking id: (tracking_id, correction)."""
    rows = saved_rows.filter(F.col("tracking_id").isNotNull() & F.col("updated_at_ts").isNotNull())
    order = F.struct("updated_at_ts", "result_id", "row_index")
    value = F.struct("order_granular_status", "billing_weight", "updated_at_ts", "result_id", "row_index")
    return rows.groupBy("tracking_id").agg(F.max_by(value, order).alias("correction"))


def corrected_states(current: DataFrame) -> DataFrame:
    """Current-state rows with their `correction` applied where it is newer than the last calculation."""
    applies = F.coalesce(F.col("correction.updated_at_ts") > F.col("last_calculated_date"), F.lit(False))

    def corrected(name: str) -> Column:
        return F.when(applies, F.coalesce(f"correction.{name}", name)).otherwise(F.col(name)).alias(name)

    return current.select(
        "tracking_id",
        corrected("order_granular_status"),
        corrected("billing_weight"),
        "last_calculated_date",
        F.when(applies, F.col("correction.updated_at_ts")).alias("corrected_at"),
        F.when(applies, F.lit("correction")).otherwise(F.lit("extract")).alias("source"),
    )


def unmatched_corrections(parcels: DataFrame, saved_rows: DataFrame) -> DataFrame:
    """Saved rows whose tracking id matches no parcel line of the month.

    The parcels are semi-joined to the (broadcast) saved tracking ids first,
    so only matching ids are shuffled, never the whole extract.
    """
    rows = saved_rows.filter(F.col("tracking_id").isNotNull())
    ids = checked_broadcast(rows.select(F.col("tracking_id").alias("_sid")).distinct(), 2_000_000)
    seen = (
        parcels.join(ids, parcels["tracking_id"] == ids["_sid"], "left_semi")
        .select(F.col("tracking_id").alias("_seen"))
        .distinct()
    )
    return rows.join(seen, rows["tracking_id"] == seen["_seen"], "left_anti").select(
        "result_id", "row_index", "tracking_id", "order_granular_status", "updated_at_ts"
    )


def correction_credit_notes(run: BillingRun, saved_rows: DataFrame) -> DataFrame:
    """What each parcel corrected after the month was billed costs more or less.

    Only parcels with a correction are looked at.  Their current lines are
    priced as billed; then weight and status take their corrected values, while
    tier, rate and the heaviest weight stay as the month had them.
    """
    parcels = run.inputs.parcels
    corrections = checked_broadcast(latest_corrections(saved_rows), run.terms.broadcast_row_limit)
    current = current_state(parcels.join(corrections, "tracking_id", "left_semi")).checkpoint()
    corrected = corrected_states(current.join(corrections, "tracking_id")).filter(F.col("source") == "correction").select(
        F.col("tracking_id").alias("_id"),
        F.col("order_granular_status").alias("_status"),
        F.col("billing_weight").alias("_weight"),
    )
    billed = run.price_lines(current).withColumn("billed", billed_amount())
    lines = billed.join(corrected, billed["tracking_id"] == corrected["_id"])
    anew = lines.withColumns({"order_granular_status": F.col("_status"), "billing_weight": F.col("_weight"), "_floor": run.band_floor})
    anew = anew.withColumn("billable_weight", billable_weight(F.col("billing_weight"), F.col("_floor"), run.terms))
    anew = with_charges(anew, run.terms).withColumn("corrected", billed_amount())
    out = anew.groupBy("tracking_id", "legacy_shipper_id").agg(
        F.sum("billed").cast(CHARGE_TYPE).alias("billed_amount"), F.sum("corrected").cast(CHARGE_TYPE).alias("corrected_amount")
    )
    adjustment = (F.col("corrected_amount") - F.col("billed_amount")).cast(CHARGE_TYPE)
    return out.withColumn("adjustment", adjustment).filter(F.col("adjustment") != 0)
