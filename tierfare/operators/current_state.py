"""Current state per tracking id: one row per parcel, the latest calculation winning.

A parcel is restated when a later extract carries it again with a later
last_calculated_date.  The current-state table keeps, per tracking id, the
winning version and how many lines each extract file contributed, so that
merging files one at a time, all at once, or merging a file twice all give
the same table (a file's contribution is replaced, never added twice).

The winner is the version with the greatest ordering key: last calculation,
then extract file name, then status and weight (nulls lowest), then the other
columns the state keeps, so lines equal in the whole key are one version.  The
lines are dealt by tracking id once, and both steps of the grouping use that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATE_COLUMNS = (
    "tracking_id",
    "legacy_shipper_id",
    "order_granular_status",
    "billing_weight",
    "from_city",
    "l2_name",
    "create_time",
    "delivery_date",
    "last_calculated_date",
    "extract_file",
)
WINNER_KEY = ("last_calculated_date", "extract_file", "order_granular_status", "billing_weight")


def version_key() -> Column:
    """A parcel line's state, in the order that decides: the greatest is the current version."""
    return F.struct(*WINNER_KEY, *[c for c in STATE_COLUMNS if c not in WINNER_KEY and c != "tracking_id"])


def file_contributions(lines: DataFrame) -> DataFrame:
    """Per tracking id: winning version, first creation and lines per extract file."""
    keyed = lines.filter(F.col("tracking_id").isNotNull()).select(
        "tracking_id", "extract_file", "create_time", version_key().alias("winner")
    )
    per_file = keyed.repartition("tracking_id").groupBy("tracking_id", "extract_file").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.max("winner").alias("winner"),
        F.min("create_time").alias("first_seen"),
    )
    return per_file.groupBy("tracking_id").agg(
        F.max("winner").alias("winner"),
        F.min("first_seen").alias("first_seen"),
        F.map_from_entries(F.collect_list(F.struct("extract_file", "_lines"))).alias("file_lines"),
    )


def merge_current_state(state: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Upsert extract lines into a current-state table keyed by tracking_id.

    state is an earlier result of this function (or None for an empty
    table).  A file already merged replaces its own contribution.
    """
    incoming = file_contributions(lines)
    if state is None:
        return incoming
    old = state.alias("o")
    new = incoming.alias("n")
    joined = old.join(new, F.col("o.tracking_id") == F.col("n.tracking_id"), "full_outer")
    newer = F.col("n.winner") >= F.col("o.winner")
    take_new = F.col("o.tracking_id").isNull() | (F.col("n.tracking_id").isNotNull() & newer)
    return joined.select(
        F.coalesce(F.col("o.tracking_id"), F.col("n.tracking_id")).alias("tracking_id"),
        F.when(take_new, F.col("n.winner")).otherwise(F.col("o.winner")).alias("winner"),
        F.least(F.col("o.first_seen"), F.col("n.first_seen")).alias("first_seen"),
        F.when(F.col("o.file_lines").isNull(), F.col("n.file_lines"))
        .when(F.col("n.file_lines").isNull(), F.col("o.file_lines"))
        .otherwise(
            F.map_zip_with(
                F.col("o.file_lines"), F.col("n.file_lines"), lambda k, a, b: F.coalesce(b, a)
            )
        )
        .alias("file_lines"),
    )


def current_rows(state: DataFrame, *more: str) -> DataFrame:
    """Flatten a current-state table into one row per tracking id; columns named in `more` stay."""
    winner_fields = [c for c in STATE_COLUMNS if c != "tracking_id"]
    return state.select(
        "tracking_id",
        *[F.col(f"winner.{c}").alias(c) for c in winner_fields],
        F.aggregate(F.map_values("file_lines"), F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("versions"),
        "first_seen",
        *more,
    )


def current_state(lines: DataFrame) -> DataFrame:
    """All lines merged at once into the current-state rows."""
    return current_rows(merge_current_state(None, lines))
