"""CSV exports of the wide signal result.

The wide layout is every bar column in table order, the 14 labels in rule
order, then both scores, the class and the strength text. Files carry one
header row whose first name is preceded by a UTF-8 byte-order mark, so
spreadsheet tools detect the encoding; empty labels are written as empty
fields and timestamps as ``yyyy-MM-dd HH:mm:ss``, plus the fraction of a
second where there is one.

Results are read back with an explicit schema: symbol codes stay text
(``0050`` keeps its zeros) and empty label fields become ``''`` again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions import labels as L
from candela.sinks.storage import new_run_folder

BOM = "\ufeff"  # UTF-8 byte-order mark, written before the first header name
SYMBOL_DIR = "symbol_dir"
SCORE_COLUMNS = [L.BUY_SIGNALS, L.SELL_SIGNALS, L.TRADE_SIGNAL, L.SIGNAL_STRENGTH]


def wide_columns(bar_columns: list[str]) -> list[str]:
    return list(bar_columns) + L.LABEL_COLUMNS_RULE_ORDER + SCORE_COLUMNS


def wide_schema(df: DataFrame) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType) for f in df.schema.fields])


def _writer(df: DataFrame):
    first = df.columns[0]
    # A timestamp as text ends at its seconds, or at the last non-zero digit of their fraction.
    times = {f.name: F.col(f.name).cast("string") for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    return (
        df.withColumns(times).withColumnRenamed(first, BOM + first)
        .write.option("header", True)
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
    )


def read_back(spark, path: str, schema: T.StructType, string_columns: list[str], **options: str) -> DataFrame:
    """Read exported CSV with ``schema``; empty text fields come back as ``''``."""
    df = spark.read.schema(schema).options(header=True, enforceSchema=True, **options).csv(path)
    text = set(string_columns)
    return df.select(*[
        F.coalesce(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in schema.fieldNames()
    ])


def _restored_text_columns() -> list[str]:
    return L.LABEL_COLUMNS_RULE_ORDER + [L.TRADE_SIGNAL, L.SIGNAL_STRENGTH]


def export_csv(wide: DataFrame, path: str) -> DataFrame:
    """Write ``wide`` as one CSV dataset (a folder of part files) and return it read back."""
    schema = wide_schema(wide)
    _writer(wide).mode("errorifexists").csv(path)
    return read_back(wide.sparkSession, path, schema, _restored_text_columns())


def export_csv_by_symbol(wide: DataFrame, path: str, num_partitions: int | None = None) -> DataFrame:
    """Write one time-ordered CSV output per symbol (``<path>/symbol_dir=<symbol>/``).

    Outputs are keyed by the real symbol, never a sanitised name, so
    ``XXXX.B`` and ``XXXX-B`` stay apart; the symbol also stays a column
    inside every file. Rows are range-partitioned by (symbol, datetime): a
    long series is written by several tasks, each a contiguous time range,
    and part files in name order follow time order. Finding the ranges and writing them
    both read a stored copy of the rows, so the rows are computed once.
    """
    spark = wide.sparkSession
    schema = wide_schema(wide)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staging = new_run_folder(spark, "csv-rows")
    wide.write.parquet(staging)
    ordered = (
        spark.read.schema(schema).parquet(staging).withColumn(SYMBOL_DIR, F.col(L.SYMBOL))
        .repartitionByRange(n, L.SYMBOL, L.DATETIME)
        .sortWithinPartitions(SYMBOL_DIR, L.DATETIME)  # the order a write partitioned by folder needs
    )
    _writer(ordered).partitionBy(SYMBOL_DIR).mode("errorifexists").csv(path)
    return read_back(spark, f"{path}/{SYMBOL_DIR}=*", schema, _restored_text_columns(), basePath=path)
