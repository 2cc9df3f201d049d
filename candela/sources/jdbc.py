"""Reading bar tables from an external SQL database in parallel time slices.

Spark's JDBC source splits a read into ``num_partitions`` range queries on a
partition column. Bar times are wall-clock times without a zone; the JDBC
partition column cannot be TIMESTAMP_NTZ, so the time is read as a timestamp
in the session zone (pin the session to UTC) and cast back afterwards.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions import labels as L

# Identifiers that may be interpolated into SQL: dotted names of word characters,
# optionally bracketed or quoted per part.
_IDENT = re.compile(r'^(\[?[A-Za-z_][A-Za-z0-9_]*\]?|"[A-Za-z_][A-Za-z0-9_]*")'
                    r'(\.(\[?[A-Za-z_][A-Za-z0-9_]*\]?|"[A-Za-z_][A-Za-z0-9_]*"))*$')


def checked_identifier(name: str) -> str:
    """Return ``name`` if it is a plain (dotted) table or column name, else raise."""
    if not name or not _IDENT.match(name):
        raise ValueError(f"not a plain SQL identifier: {name!r}")
    return name


def time_bounds_query(table: str, time_col: str = L.DATETIME) -> str:
    """A subquery giving the first and last bar time of ``table``."""
    t, c = checked_identifier(table), checked_identifier(time_col)
    return f"(SELECT MIN({c}) AS lo, MAX({c}) AS hi, COUNT(*) AS n FROM {t}) bounds"


def read_time_bounds(spark: SparkSession, url: str, table: str, properties: dict) -> tuple:
    """(first time, last time, row count) of a bar table, computed by the server."""
    row = spark.read.jdbc(url, time_bounds_query(table), properties=properties).first()
    return row["lo"], row["hi"], row["n"]


def jdbc_read_options(url: str, table: str, lo, hi, num_partitions: int, properties: dict,
                      time_col: str = L.DATETIME, fetch_size: int = 10000) -> dict:
    """Options for a partitioned JDBC read of ``table`` on its time column."""
    opts = dict(properties)
    opts.update({
        "url": url,
        "dbtable": checked_identifier(table),
        "partitionColumn": checked_identifier(time_col),
        "lowerBound": str(lo),
        "upperBound": str(hi),
        "numPartitions": str(int(num_partitions)),
        "fetchsize": str(int(fetch_size)),
    })
    return opts


def read_bars_jdbc(spark: SparkSession, url: str, table: str, properties: dict, *,
                   num_partitions: int = 64, time_col: str = L.DATETIME,
                   bounds: tuple | None = None) -> DataFrame:
    """Read a bar table over JDBC as ``num_partitions`` parallel time-range queries.

    Rows outside the bounds still arrive (the first and last ranges are open),
    so the result holds every row; the bar time comes back as TIMESTAMP_NTZ
    and numeric columns as doubles.
    """
    lo, hi = (bounds or read_time_bounds(spark, url, table, properties))[:2]
    if lo is None:
        opts = dict(properties, url=url, dbtable=checked_identifier(table))
    else:
        opts = jdbc_read_options(url, table, lo, hi, num_partitions, properties, time_col)
    df = spark.read.format("jdbc").options(**opts).load()
    casts = {}
    for c in df.columns:
        if c == time_col:
            casts[c] = F.col(c).cast("timestamp_ntz")
        elif c in L.BAR_NUMERIC_COLUMNS:
            casts[c] = F.col(c).cast("double")
    return df.withColumns(casts)
