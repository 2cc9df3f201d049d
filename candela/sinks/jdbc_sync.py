"""Upserting signal rows into an external SQL signal table.

Spark writes the rows to a staging table in parallel (batched inserts from
every task), then one ``MERGE`` statement on the server applies them to the
target by (symbol, datetime): matched rows take the new values and keep their
identity ``id``; new rows are inserted and get ids from the server. Only the
``MERGE`` changes the target, so a sync is all or nothing. The statements are
written for SQL Server (``IDENTITY`` ids, ``NVARCHAR`` text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from candela.functions import labels as L
from candela.sinks.signal_table import check_unique_keys, conform_signals
from candela.sources.jdbc import checked_identifier

_TYPES = {"datetime": "DATETIME2", "symbol": "NVARCHAR(20)", "close_price": "FLOAT",
          L.BUY_SIGNALS: "FLOAT", L.SELL_SIGNALS: "FLOAT"}


def create_table_statement(target: str) -> str:
    """DDL creating the signal table (identity id, 21 columns) when it does not exist."""
    t = checked_identifier(target)
    cols = ",\n  ".join(f"{c} {_TYPES.get(c, 'NVARCHAR(50)')}" for c in L.STORED_COLUMNS)
    return (f"IF OBJECT_ID(N'{t}', N'U') IS NULL\nCREATE TABLE {t} (\n"
            f"  id INT IDENTITY(1,1) PRIMARY KEY,\n  {cols}\n)")


def merge_statement(target: str, staging: str) -> str:
    """One server-side MERGE applying the staging rows to the target by (symbol, datetime)."""
    t, s = checked_identifier(target), checked_identifier(staging)
    sets = ",\n    ".join(f"t.{c} = s.{c}" for c in L.REPLACED_COLUMNS)
    cols = ", ".join(L.STORED_COLUMNS)
    vals = ", ".join(f"s.{c}" for c in L.STORED_COLUMNS)
    return (f"MERGE INTO {t} AS t\nUSING {s} AS s\n"
            f"ON t.symbol = s.symbol AND t.datetime = s.datetime\n"
            f"WHEN MATCHED THEN UPDATE SET\n    {sets}\n"
            f"WHEN NOT MATCHED BY TARGET THEN INSERT ({cols}) VALUES ({vals});")


def _execute(spark, url: str, properties: dict, statements: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.executeUpdate(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def sync_signals_jdbc(rows: DataFrame, url: str, target: str, properties: dict,
                      staging: str | None = None, batch_size: int = 1000,
                      num_partitions: int = 16) -> None:
    """Upsert signal rows into ``target`` through a staging table and one MERGE.

    Keys are checked unique and non-NULL before anything is written; text
    columns are written as ``''`` rather than NULL.
    """
    stage = checked_identifier(staging or f"{target}_staging")
    conformed = conform_signals(rows).fillna("", [c for c in L.STORED_COLUMNS
                                                 if c not in (L.DATETIME, "close_price",
                                                              L.BUY_SIGNALS, L.SELL_SIGNALS)])
    check_unique_keys(conformed)
    spark = rows.sparkSession
    _execute(spark, url, properties, [create_table_statement(target)])
    (conformed.coalesce(num_partitions).write.format("jdbc")
     .options(**properties).option("url", url).option("dbtable", stage)
     .option("batchsize", batch_size).option("truncate", True).mode("overwrite").save())
    _execute(spark, url, properties, [merge_statement(target, stage)])
