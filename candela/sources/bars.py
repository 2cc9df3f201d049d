"""Reading bar tables and turning raw deliveries into clean per-symbol series.

A bar table holds every delivery of every bar: exact repeats, later revisions
of the same bar, late arrivals and rows with a missing or unreadable time.
The signal rules need one row per ``(symbol, bar time)``: the latest delivery.

Deduplication is a grouped aggregate on the bar key, so Spark pre-aggregates on
the map side: a bar delivered a million times is collapsed inside each input
split before anything is shuffled.

A series that will be cut into calendar slices for its windows is instead
deduplicated on the slice partitioning itself: the deliveries are shuffled
once by ``(symbol, slice)`` and the aggregate runs inside those partitions,
which the windowed pass and its staged copy then reuse. That saves a whole
shuffle of the bars; what it gives up is only the collapsing of repeats that
happen to share an input split (revisions and late deliveries rarely do).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions import labels as L
from candela.functions.exprs import CHUNK, epoch_micros, nan_to_null, parse_bar_time, slice_column

BAR_TIME = "bar_time"


def bar_schema(text_time: bool = False) -> T.StructType:
    """Schema of a bar table; hourly feeds deliver the bar time as text."""
    fields = [
        T.StructField(L.SYMBOL, T.StringType()),
        T.StructField(L.MARKET, T.StringType()),
        T.StructField(L.DATETIME, T.StringType() if text_time else T.TimestampNTZType()),
    ]
    fields += [T.StructField(c, T.DoubleType()) for c in L.BAR_NUMERIC_COLUMNS]
    fields.append(T.StructField(L.INGESTED_AT, T.TimestampNTZType()))
    return T.StructType(fields)


INSTRUMENTS_SCHEMA = T.StructType([
    T.StructField("instrument_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("lot_size", T.IntegerType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

WATCHLISTS_SCHEMA = T.StructType([
    T.StructField("watchlist_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("entries", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

WEIGHT_SETS_SCHEMA = T.StructType([
    T.StructField("weight_set", T.StringType()),
    T.StructField("weight_key", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])


def signal_table_schema(with_id: bool = True) -> T.StructType:
    fields = [T.StructField(L.SIGNAL_ID, T.LongType())] if with_id else []
    for c in L.STORED_COLUMNS:
        if c == L.DATETIME:
            t = T.TimestampNTZType()
        elif c in ("close_price", L.BUY_SIGNALS, L.SELL_SIGNALS):
            t = T.DoubleType()
        else:
            t = T.StringType()
        fields.append(T.StructField(c, t))
    return T.StructType(fields)


def table_path(data_dir: str, table: str) -> str:
    """Location of a table in a folder of Parquet tables (``<dir>/<table>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, table))


def period_table(period: str) -> str:
    try:
        return L.PERIOD_TABLES[period]
    except KeyError:
        raise ValueError(f"unknown period {period!r}; expected one of {sorted(L.PERIOD_TABLES)}") from None


def read_bars(spark: SparkSession, data_dir: str, period: str = "1d", table: str | None = None) -> DataFrame:
    """Read a bar table with an explicit schema.

    ``table`` names the table explicitly and wins over ``period``; hourly
    tables (period ``1h``) keep their text bar time in ``datetime``.
    """
    name = table or period_table(period)
    return read_table(spark, data_dir, name, bar_schema(text_time=(period == "1h")))


def with_bar_time(bars: DataFrame) -> DataFrame:
    """Add ``bar_time``: the parsed bar time, NULL where the text names no real time.

    Works for text and timestamp ``datetime`` columns alike, so every row is kept.
    """
    dt = bars.schema[L.DATETIME].dataType
    if isinstance(dt, T.StringType):
        return bars.withColumn(BAR_TIME, parse_bar_time(L.DATETIME))
    return bars.withColumn(BAR_TIME, F.col(L.DATETIME).cast("timestamp_ntz"))


def with_symbol(bars: DataFrame) -> DataFrame:
    """A table without a symbol column holds one instrument: its series is called ``Unknown``."""
    return bars if L.SYMBOL in bars.columns else bars.withColumn(L.SYMBOL, F.lit(L.UNKNOWN_SYMBOL))


def delivery_order(has_text_time: bool) -> Column:
    """A number that is largest for the current delivery of a bar.

    Latest ``ingested_at`` wins. Text-time tables can deliver one bar under two
    texts ingested together; only ``YYYY-MM-DD HH:MM:SS`` and
    ``YYYY-MM-DDTHH:MM:SS`` parse, so the smaller text is the one with the
    space, which gets the extra unit. Being a plain long, the ordering keeps the
    dedup a hash aggregate with map-side combining.
    """
    order = epoch_micros(L.INGESTED_AT) * 2
    if has_text_time:
        order = order + F.when(F.substring(F.col(L.DATETIME), 11, 1) == " ", 1).otherwise(0)
    return order


def current_deliveries(bars: DataFrame, columns: list[str] | None = None,
                       key: tuple[str, ...] = (L.SYMBOL,), slice_days: int | None = None,
                       num_partitions: int | None = None) -> DataFrame:
    """One row per ``(symbol, bar time)``: the current delivery; rows without a time are dropped.

    The result keeps ``columns`` (default: every column) as stored, NaN included;
    ``datetime`` holds the bar time as a timestamp, also for text-time tables.
    ``key`` names the series (``symbol``, plus any column that splits it).
    Rows delivered together for one bar are copies, so each column can be taken
    independently from the row with the largest delivery order.

    With ``slice_days`` the rows are hash-partitioned by ``(key, slice)`` into
    ``num_partitions`` (default ``spark.sql.shuffle.partitions``) partitions
    before the aggregate, and the result carries the slice as ``_chunk``.
    """
    bars = with_symbol(bars)
    has_text = isinstance(bars.schema[L.DATETIME].dataType, T.StringType)
    k = list(key)
    wanted = columns if columns is not None else bars.columns
    keep = [c for c in wanted if c not in (*k, L.DATETIME, BAR_TIME, CHUNK)]
    src = with_bar_time(bars).where(F.col(BAR_TIME).isNotNull()).withColumn("_order", delivery_order(has_text))
    group = [*k, BAR_TIME]
    if slice_days is not None:
        n = num_partitions or int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        src = src.withColumn(CHUNK, slice_column(BAR_TIME, slice_days, n)).repartition(n, *k, CHUNK)
        group = [*k, CHUNK, BAR_TIME]
    if keep:
        out = src.groupBy(*group).agg(*[F.max_by(c, "_order").alias(c) for c in keep])
    else:
        out = src.select(*group).distinct()
    out = out.withColumnRenamed(BAR_TIME, L.DATETIME)
    tail = [CHUNK] if slice_days is not None else []
    return out.select(*k, *[c for c in wanted if c not in k and c in out.columns], *tail)


def bar_series(bars: DataFrame, columns: list[str] | None = None,
               key: tuple[str, ...] = (L.SYMBOL,), slice_days: int | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """The clean series the rules run on: current deliveries with NaN read as NULL.

    ``columns`` picks the value columns to carry (default: the rule inputs),
    so the scan reads only what the job needs. Numeric columns keep the dedup
    a hash aggregate; text columns such as ``market`` are carried on request.
    ``slice_days`` plans the dedup on the ``(key, slice)`` partitioning the
    sliced windows use (see ``current_deliveries``); ``_chunk`` is then kept.
    """
    k = list(key)
    wanted = columns if columns is not None else L.RULE_INPUT_COLUMNS
    wanted = [*k, L.DATETIME] + [c for c in wanted if c not in (*k, L.DATETIME, CHUNK)]
    cur = current_deliveries(bars, wanted, key=tuple(k), slice_days=slice_days, num_partitions=num_partitions)
    return rule_values(cur, [*wanted, CHUNK] if slice_days is not None else wanted)


def rule_values(bars: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of current deliveries as the rules read them: NaN is NULL."""
    return bars.select(*[nan_to_null(c).alias(c) if c in L.BAR_NUMERIC_COLUMNS else F.col(c) for c in columns])


def time_range(bars: DataFrame, lo: str, hi: str) -> DataFrame:
    """Bars with ``lo <= datetime < hi`` (a half-open slice), every delivery kept.

    The predicate reaches the Parquet scan as pushed filters, so a slice reads
    only the row groups whose time statistics overlap it.
    """
    lo_c = F.lit(lo).cast("timestamp_ntz")
    hi_c = F.lit(hi).cast("timestamp_ntz")
    return bars.where((F.col(L.DATETIME) >= lo_c) & (F.col(L.DATETIME) < hi_c))
