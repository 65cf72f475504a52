"""Streaming ingest of finance CSV files arriving as raw lines.

Each landing file holds the lines of one extract file, so every micro-batch
carries whole files and each file's header applies only to its own lines.
The batch is parsed with the same rules as the batch ingest; readable rows
and quarantined lines are written under the batch id, so a replayed batch
writes the same folders again instead of duplicating lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tierfare.config import DEFAULT_TERMS, BillingTerms
from tierfare.sources.extract_files import ExtractIngest
from tierfare.streaming.counts import _write_batch_once, all_batches, landed_files

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def ingest_stream(
    spark: SparkSession, landing: str, checkpoint: str, output: str, terms: BillingTerms = DEFAULT_TERMS
) -> tuple[DataFrame | None, DataFrame | None]:
    """Run the ingest over every file that has arrived; return (rows, quarantine) so far."""
    lines = landed_files(spark, landing, LINE_SCHEMA)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = ExtractIngest(batch, terms)
        _write_batch_once(parsed.rows, f"{output}/rows", batch_id)
        _write_batch_once(parsed.quarantine, f"{output}/quarantine", batch_id)

    query = (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return all_batches(spark, f"{output}/rows"), all_batches(spark, f"{output}/quarantine")
