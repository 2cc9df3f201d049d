"""Jobs on the bar feed itself: parsing, validation, dedup, profiles and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.operators import quality
from candela.functions.exprs import time_chunk
from candela.operators.series import CHUNK, DEFAULT_CHUNK_DAYS, series_position
from candela.sinks.storage import new_run_folder
from candela.sources.bars import (
    BAR_TIME,
    INSTRUMENTS_SCHEMA,
    WATCHLISTS_SCHEMA,
    bar_schema,
    bar_series,
    current_deliveries,
    read_bars,
    read_table,
    signal_table_schema,
    time_range,
    with_bar_time,
)
from candela.sources.watchlists import parse_watchlists, symbol_presence as presence


def hourly_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hourly row with its text time and the strictly parsed ``bar_time``."""
    bars = read_bars(spark, data_dir, "1h")
    return with_bar_time(bars).select(L.SYMBOL, L.DATETIME, L.INGESTED_AT, BAR_TIME)


def bar_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split hourly deliveries into a clean table and a quarantine with reasons.

    The clean table holds one row per (symbol, bar time), the current
    delivery; the quarantine holds every other row with why it was rejected.
    Returns the quarantine, read back.
    """
    root = out_dir or new_run_folder(spark, "validation")
    bars = read_bars(spark, data_dir, "1h")
    current_deliveries(bars).write.mode("errorifexists").parquet(f"{root}/bars_1h_clean")
    quality.rejected_deliveries(bars).write.mode("errorifexists").parquet(f"{root}/bars_1h_quarantine")
    return spark.read.parquet(f"{root}/bars_1h_quarantine")


def bar_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the one-minute feed reduced to the current delivery of each bar; return it read back."""
    root = out_dir or new_run_folder(spark, "dedup")
    bars = read_bars(spark, data_dir, "1m")
    current_deliveries(bars).write.mode("errorifexists").parquet(f"{root}/bars_1m")
    return spark.read.schema(bar_schema()).parquet(f"{root}/bars_1m")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and first and last bar time of each bar table."""
    out = None
    for period, table in L.PERIOD_TABLES.items():
        part = quality.table_profile(read_bars(spark, data_dir, period)).select(
            F.lit(table).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def time_range_scan(spark: SparkSession, data_dir: str, lo: str = "2024-01-01 00:00:00",
                    hi: str = "2024-04-01 00:00:00") -> DataFrame:
    """Daily bars with ``lo <= datetime < hi``, every delivery kept (a pushed-down range scan)."""
    return time_range(read_bars(spark, data_dir, "1d"), lo, hi)


def watchlist_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each watchlist's raw symbol text split into clean symbols."""
    return parse_watchlists(read_table(spark, data_dir, "watchlists", WATCHLISTS_SCHEMA))


def symbol_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watchlist and requested symbol: bars in its period's table; 0 when missing."""
    wl = read_table(spark, data_dir, "watchlists", WATCHLISTS_SCHEMA)
    return presence(wl, {p: read_bars(spark, data_dir, p) for p in L.PERIOD_TABLES})


def bar_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily series row numbered 0, 1, 2, ... along its symbol's series."""
    keys = current_deliveries(read_bars(spark, data_dir, "1d"), [L.SYMBOL, L.DATETIME])
    sliced = keys.withColumn(CHUNK, time_chunk(L.DATETIME, DEFAULT_CHUNK_DAYS["1d"]))
    return series_position(sliced).select(L.SYMBOL, L.DATETIME, "bar_index")


def instrument_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar symbols without instruments and instruments without bars."""
    instruments = read_table(spark, data_dir, "instruments", INSTRUMENTS_SCHEMA)
    tables = {f"rows_{p}": read_bars(spark, data_dir, p) for p in L.PERIOD_TABLES}
    return quality.instrument_coverage(instruments, tables)


def bar_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar table and symbol, how dirty the feed is."""
    out = None
    for period, table in L.PERIOD_TABLES.items():
        part = quality.bar_quality_profile(read_bars(spark, data_dir, period)).select(
            F.lit(table).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def export_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols whose per-symbol export file names would collide."""
    return quality.export_name_collisions(read_bars(spark, data_dir, "1d"), "bars_1d")


def indicator_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars whose vendor moving averages disagree with their own closes."""
    series = bar_series(read_bars(spark, data_dir, "1d"), columns=["close_price", "ma5", "ma20"])
    return quality.indicator_check(series)


def signal_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored signal table: repeated keys, orphans, NULL times and strength text."""
    stored = read_table(spark, data_dir, "signal_history", signal_table_schema(with_id=True))
    keys = current_deliveries(read_bars(spark, data_dir, "1d"), [L.SYMBOL, L.DATETIME])
    return quality.signal_history_audit(stored, keys)
