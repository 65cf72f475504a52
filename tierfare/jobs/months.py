"""Jobs over this month and the month before."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfare.jobs.billing import billing_run, prior_run
from tierfare.jobs.sources import write_ingest, write_table
from tierfare.plans import accrual, closing, months, rate_cards
from tierfare.plans.corrections import correction_credit_notes as credit_notes
from tierfare.plans.corrections import latest_corrections
from tierfare.plans.export import tier_report_written
from tierfare.plans.monthly import CHARGE_TYPE, RATED_COLUMNS, BillingRun
from tierfare.sinks.published import publish_month
from tierfare.sinks.storage import output_root
from tierfare.sources.csv_records import lines_of, records
from tierfare.sources.extract_files import ExtractIngest
from tierfare.sources.saved_results import saved_result_rows
from tierfare.sources.tables import EXTRACT_LINES, LANE_RATES, RATE_CARD_LINES, REMARK_FILES, SAVED_RESULTS, read_table


def backfill_billing_months(
    spark: SparkSession, tables_dir: str, root: str | None = None, table: str = "rated_parcels_by_month"
) -> DataFrame:
    """Both months rated from their own tables and published in one table; rows and charges per month and bucket."""
    root = root or output_root(spark, "rated_table")
    runs = [prior_run(spark, tables_dir), billing_run(spark, tables_dir)]
    for run in runs:
        publish_month(run.rated, root, run.terms.billing_month, table)
    stored = spark.table(table).filter(F.col("billing_month").isin(*[run.terms.billing_month for run in runs]))
    return stored.groupBy("billing_month", "bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("base_charge").cast(CHARGE_TYPE).alias("billed"),
        F.sum("return_charge").cast(CHARGE_TYPE).alias("returns_billed"),
    )


def double_billed_across_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels billed in this month and the month before, with both amounts."""
    return months.double_billed(prior_run(spark, tables_dir), billing_run(spark, tables_dir))


def charge_change_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each pricing region's charges moved since the month before: volume, weight and rates."""
    return months.charge_change_by_region(prior_run(spark, tables_dir), billing_run(spark, tables_dir))


def month_end_tier_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's forecast month-end volume and tier on every day of the month."""
    return months.month_end_tier_forecast(billing_run(spark, tables_dir), prior_run(spark, tables_dir))


def tier_dispute_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price tiers as counted, and as counted once per parcel with clean destination spelling."""
    return months.tier_dispute_check(billing_run(spark, tables_dir))


def lane_rate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates that moved between last month's and this month's rate card, per lane."""
    return rate_cards.lane_rate_changes(read_table(spark, tables_dir, f"prior_{LANE_RATES}"), read_table(spark, tables_dir, LANE_RATES))


def correction_credit_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit or debit of each parcel corrected after the month was billed."""
    return credit_notes(billing_run(spark, tables_dir), saved_result_rows(read_table(spark, tables_dir, SAVED_RESULTS)))


def bill_by_creation_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volumes, tiers and charges of two months as delivered, and with every parcel in its month of creation."""
    return months.bill_by_creation_month(prior_run(spark, tables_dir), billing_run(spark, tables_dir))


def accrue_charges_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges of the month so far after each extract file, and what the file changed on earlier lines."""
    return accrual.accrued_charges(billing_run(spark, tables_dir))


def price_draft_rate_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month's charges per region under its own rate card and under the draft of the next."""
    card = rate_cards.exported_rate_card(read_table(spark, tables_dir, RATE_CARD_LINES))
    return rate_cards.price_draft_rate_card(billing_run(spark, tables_dir), card)


def close_billing_month(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """What each shipper finally owes, over every delivered file and with each parcel once in its latest corrected state.

    Lines that cannot be read, the final tier report and the final rated parcels are written under root.
    """
    root = root or output_root(spark, "closed_month")
    run = billing_run(spark, tables_dir)
    lines = run.inputs.parcels.select("tracking_id", *closing.VERSION)
    delivered = {
        "extract_lines": read_table(spark, tables_dir, EXTRACT_LINES),
        "remark_files": records(lines_of(read_table(spark, tables_dir, REMARK_FILES))),
    }
    for name, texts in delivered.items():
        read = write_ingest(ExtractIngest(texts, run.terms), f"{root}/{name}").filter(~F.col("rejected"))
        lines = lines.unionByName(closing.ingested_lines(read))
    corrections = latest_corrections(saved_result_rows(read_table(spark, tables_dir, SAVED_RESULTS)))
    final = write_table(closing.final_lines(lines, corrections), f"{root}/parcels")
    closed = BillingRun(replace(run.inputs, parcels=final), run.terms)
    tier_report_written(closed, f"{root}/tier_report")
    rated = write_table(closed.priced.select("legacy_shipper_id", *RATED_COLUMNS), f"{root}/rated_parcels")
    return closing.amounts_due(final, rated)
