"""Load the billing inputs.

The month's parcels and the three lookup sheets are read as tables from one
folder (``<folder>/<name>.parquet``).  Reads are lazy: Catalyst prunes the
columns each job uses and pushes its filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfare.config import DEFAULT_TERMS, BillingTerms

PARCELS = "parcels"
AREA_REGIONS = "area_regions"
VOLUME_TIERS = "volume_tiers"
LANE_RATES = "lane_rates"
EXTRACT_LINES = "extract_lines"
SAVED_RESULTS = "saved_results"
REMARK_FILES = "remark_files"
RATE_CARD_LINES = "rate_card_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table by name from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def row_count_at_most(df: DataFrame, row_limit: int) -> bool:
    """True when df holds at most row_limit rows.

    The count stops after row_limit + 1 rows, so the check stays cheap even
    when the table turns out to be large.
    """
    return df.limit(row_limit + 1).count() <= row_limit


def checked_broadcast(df: DataFrame, row_limit: int) -> DataFrame:
    """Mark a lookup for broadcast only when its size is checked to be small.

    A table above the limit is left to the planner (sort-merge or shuffled
    hash join), so a lookup that grows with the data cannot exhaust memory.
    """
    return F.broadcast(df) if row_count_at_most(df, row_limit) else df


# Results of lookup size checks, keyed by the lookups' files (name, size, time),
# so jobs over the same sheets in one application check them once.
_SIZE_CHECKS: dict[tuple, bool] = {}


def _files_fingerprint(frames: tuple[DataFrame, ...]) -> tuple | None:
    from tierfare.sinks.storage import Storage

    files = []
    for df in frames:
        names = df.inputFiles()
        if not names:
            return None
        files.extend(names)
    try:
        return tuple(Storage(frames[0].sparkSession).file_fingerprint(sorted(set(files))))
    except Exception:
        # no file system access from this session: check the sizes every time
        return None


@dataclass
class BillingInputs:
    """The four inputs of a monthly run, as DataFrames."""

    parcels: DataFrame
    area_regions: DataFrame
    volume_tiers: DataFrame
    lane_rates: DataFrame
    terms: BillingTerms = DEFAULT_TERMS

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, terms: BillingTerms = DEFAULT_TERMS, prefix: str = ""
    ) -> "BillingInputs":
        """The inputs in a folder; `prefix` names another month's tables, such as prior_ for the month before.

        The region sheet serves all months.
        """
        return cls(
            parcels=read_table(spark, folder, prefix + PARCELS),
            area_regions=read_table(spark, folder, AREA_REGIONS),
            volume_tiers=read_table(spark, folder, prefix + VOLUME_TIERS),
            lane_rates=read_table(spark, folder, prefix + LANE_RATES),
            terms=terms,
        )

    @cached_property
    def lookups_are_small(self) -> bool:
        """True when every lookup sheet passed the broadcast size check."""
        limit = self.terms.broadcast_row_limit
        fingerprint = _files_fingerprint(self.lookup_tables)
        key = (fingerprint, limit) if fingerprint is not None else None
        if key in _SIZE_CHECKS:
            return _SIZE_CHECKS[key]
        counts = [df.limit(limit + 1).agg(F.count(F.lit(1)).alias("n")) for df in self.lookup_tables]
        combined = counts[0]
        for c in counts[1:]:
            combined = combined.unionByName(c)
        small = all(row.n <= limit for row in combined.collect())
        if key is not None:
            _SIZE_CHECKS[key] = small
        return small

    @property
    def lookup_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return (self.area_regions, self.volume_tiers, self.lane_rates)

    def lookup(self, df: DataFrame) -> DataFrame:
        """A lookup sheet, hinted for broadcast when the size check passed."""
        return F.broadcast(df) if self.lookups_are_small else df
