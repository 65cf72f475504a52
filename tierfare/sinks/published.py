"""Tables that any reader can trust while they are replaced: files in new folders, one catalog view in front.

Files are never changed.  A new version is written to a folder of its own, under
a name that Spark's file listing skips, and then the catalog view is pointed at
it.  That is a single step, so a reader who names the view gets the old or the
new rows, never a mix, and a query that has started goes on with the files it
began with.  Old folders stay until the operator's retention policy removes
them.  On a cluster the views live in the shared metastore.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def _quoted(path: str) -> str:
    return "`" + path.replace("`", "``") + "`"


def replace_table(df: DataFrame, root: str, view: str, *partition_by: str) -> DataFrame:
    """Write df as the whole new content of `view` and return it read back.

    df may read the view itself.  Partitioned rows are first dealt by
    partition in pieces of even size, so the number of files follows the
    amount of data and not the number of tasks.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/_versions/{view}-{uuid.uuid4().hex}"
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    rows.write.partitionBy(*partition_by).parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(map(_quoted, df.columns))} FROM parquet.{_quoted(path)}")
    return spark.table(view)


def _month_view(table: str, month: str) -> str:
    return f"{table}_{month.replace('-', '_')}"


def published_months(spark: SparkSession, table: str) -> list[str]:
    """The months a table holds, such as 2026-11."""
    database, _, name = table.rpartition(".")
    names = [t.name for t in spark.catalog.listTables(database or None)]
    found = [re.fullmatch(rf"{re.escape(name.lower())}_(\d{{4}})_(\d\d)", n) for n in names]
    return sorted("-".join(m.groups()) for m in found if m)


def publish_month(rated: DataFrame, root: str, month: str, table: str) -> None:
    """Replace one month of `table`, partitioned by bucket; no other month is touched.

    Each month has a view of its own, and the table is the view over all months.
    """
    spark = rated.sparkSession
    known = published_months(spark, table)
    replace_table(rated, root, _month_view(table, month), "bucket")
    if month not in known or not spark.catalog.tableExists(table):
        months = sorted({*known, month})
        parts = [f"SELECT '{m}' AS billing_month, * FROM {_month_view(table, m)}" for m in months]
        spark.sql(f"CREATE OR REPLACE VIEW {table} AS {' UNION ALL '.join(parts)}")
