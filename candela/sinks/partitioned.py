"""Tables partitioned by bar month, rewritten one touched partition at a time.

Incremental jobs change a few months of a large table per batch. Each batch
copies the rows it keeps of the touched month partitions to a staging folder,
then replaces exactly those partitions (dynamic partition overwrite) with these
and its new rows; untouched months are never read or written. New rows are thus
written once, and only old ones twice. A batch that is replayed after a
failure goes on with the staged copies its first attempt completed, so months
that were being replaced at that moment are written whole again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions import labels as L
from candela.sinks.storage import path_exists

MONTH = "bar_month"


def bar_month(ts: str | Column = L.DATETIME) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM")


def with_month(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(MONTH, T.StringType())])


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table (with its ``bar_month`` column), or an empty frame before the first write."""
    full = with_month(schema)
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def dealt_by(rows: DataFrame, part: str) -> DataFrame:
    """``rows`` dealt out so that few tasks write each value of ``part``; adaptive execution splits a large one over several."""
    return rows.hint("rebalance", F.col(part))


def month_names(rows: DataFrame) -> list[str]:
    """The months that occur in the column ``bar_month`` of ``rows``."""
    return [row[0] for row in rows.select(MONTH).distinct().collect()]


def touched(table: DataFrame, months: list[str]) -> DataFrame:
    """Rows of ``table`` in ``months``; only their folders are read."""
    return table.where(F.col(MONTH).isin(months))


def staged_once(content: DataFrame, staging: str) -> DataFrame:
    """``content`` written to ``staging`` and read back; a copy that an earlier attempt completed is kept.

    An attempt that stops while it replaces a table leaves that table incomplete. The next one
    must not derive the content from it again, but finish with the copy made before.
    """
    spark = content.sparkSession
    if not path_exists(spark, f"{staging}/_SUCCESS"):
        content.write.mode("overwrite").parquet(staging)
    return spark.read.schema(content.schema).parquet(staging)


def replace_partitions(content: DataFrame, path: str, staging: str) -> None:
    """Replace the month partitions present in ``content`` with it; others stay.

    An attempt that stops here is replayed, so ``content`` may depend on the table only through copies that
    ``staged_once`` made before. If a whole copy of the content itself is in ``staging``, that one is used.
    """
    if path_exists(content.sparkSession, f"{staging}/_SUCCESS"):
        content = staged_once(content, staging)
    (dealt_by(content, MONTH).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(MONTH).parquet(path))


def replace_table(content: DataFrame, path: str, staging: str) -> None:
    """Replace a small unpartitioned table with ``content`` (staged first)."""
    staged_once(content, staging).write.mode("overwrite").parquet(path)
