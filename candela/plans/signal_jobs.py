"""End-to-end signal jobs: read bars, analyse, store, export.

Each job function takes a SparkSession and the folder holding the Parquet
tables (``bars_1d``, ``bars_1h``, ``bars_1m``, ``signal_history``, ...). Jobs
that store results write below a fresh run folder inside the session's shared
checkpoint location (``spark.checkpoint.dir``), or below ``warehouse`` when
given, and return what they stored, read back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.operators import reports
from candela.operators.quality import rejected_deliveries
from candela.operators.series import CHUNK
from candela.plans.signal_run import analyze_bars, as_of, stored_rows
from candela.sinks.csv_export import export_csv, export_csv_by_symbol, wide_columns
from candela.sinks.signal_table import SignalTable, change_summary, signal_table_name
from candela.sinks.storage import new_run_folder
from candela.sources.bars import (
    read_bars,
    read_table,
    signal_table_schema,
    WATCHLISTS_SCHEMA,
)
from candela.sources.watchlists import requested_symbols

SIGNAL_HISTORY = "signal_history"


@dataclass
class SignalRun:
    """What a signal job produced: the stored table and the four summary reports."""

    table: DataFrame
    rows: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)


def summary_reports(rows: DataFrame) -> dict[str, DataFrame]:
    """The four per-symbol summary reports of a run."""
    return {
        "signal_coverage": reports.signal_coverage(rows),
        "signal_distribution": reports.signal_distribution(rows),
        "strength_stats": reports.strength_stats(rows),
        "latest_signals": reports.latest_signals(rows),
    }


def run_signal_job(spark: SparkSession, bars: DataFrame, period: str, warehouse: str,
                   table_name: str, write_reports: bool = False, quarantine: bool = False,
                   **kwargs) -> SignalRun:
    """Analyse ``bars`` and upsert the stored columns into ``warehouse/table_name``.

    The scored rows are staged once (written) and the upsert and the reports
    read that copy, so the pipeline runs once. ``write_reports`` also writes
    the four summary reports to ``warehouse/reports/<table_name>/<report>``;
    ``quarantine`` writes the rejected deliveries (bad times, superseded and
    repeated rows) with their reasons to ``warehouse/quarantine/<table_name>``.
    """
    frame = analyze_bars(bars, period, **kwargs)
    table = SignalTable(spark, warehouse, table_name)
    table.create_if_absent()
    staged = table.stage(stored_rows(frame))
    stored = table.upsert_staged(staged)
    summaries = summary_reports(staged)
    if write_reports:
        for name, report in summaries.items():
            report.write.mode("overwrite").parquet(f"{warehouse}/reports/{table_name}/{name}")
    if quarantine:
        rejected_deliveries(bars).write.mode("overwrite").parquet(f"{warehouse}/quarantine/{table_name}")
    return SignalRun(table=stored, rows=staged, reports=summaries)


def _default_warehouse(spark: SparkSession, warehouse: str | None) -> str:
    return warehouse or new_run_folder(spark, "warehouse")


def daily_signal_run(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Label, score and classify every daily bar and upsert into ``trade_signals_1d``."""
    source = "bars_1d"
    bars = read_bars(spark, data_dir, "1d")
    run = run_signal_job(spark, bars, "1d", _default_warehouse(spark, warehouse), signal_table_name(source),
                         write_reports=True)
    return run.table


def hourly_signal_run(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The same over hourly bars, whose text times are parsed strictly first.

    Rows whose time text names no real time, and superseded or repeated
    deliveries, are written to a quarantine table with their reasons.
    """
    bars = read_bars(spark, data_dir, "1h")
    run = run_signal_job(spark, bars, "1h", _default_warehouse(spark, warehouse), signal_table_name("bars_1h"),
                         quarantine=True)
    return run.table


def minute_signal_run(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The same over one-minute bars; slices keep a very large pair from landing in one task."""
    bars = read_bars(spark, data_dir, "1m")
    run = run_signal_job(spark, bars, "1m", _default_warehouse(spark, warehouse), signal_table_name("bars_1m"))
    return run.table


def market_signal_run(spark: SparkSession, data_dir: str, market: str = "stock_tw", period: str = "1d",
                      table: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Run one market's bars of one period (an explicit table wins over the period).

    The market filter reaches the Parquet scan; a symbol's series only uses
    its own rows, so results equal those rows of the whole-table run. Results
    go to ``<warehouse>/<market>/trade_signals_<period>``.
    """
    source = table or f"bars_{period}"
    bars = read_bars(spark, data_dir, period, table=table).where(F.col(L.MARKET) == F.lit(market))
    root = f"{_default_warehouse(spark, warehouse)}/{market}"
    run = run_signal_job(spark, bars, period, root, signal_table_name(source))
    return run.table.drop(L.SIGNAL_ID)


def range_signals(spark: SparkSession, data_dir: str, lo: str = "2025-01-01 00:00:00",
                  hi: str = "2025-07-01 00:00:00", period: str = "1d") -> DataFrame:
    """Signals of bars with ``lo <= datetime < hi``, computed with each symbol's full earlier history.

    Bars at or after ``hi`` cannot influence the window, so the scan is cut
    there (a pushed-down filter); earlier bars feed lags, windows and carried
    closes.
    """
    bars = read_bars(spark, data_dir, period)
    if period != "1h":
        bars = bars.where(F.col(L.DATETIME) < F.lit(hi).cast("timestamp_ntz"))
    frame = analyze_bars(bars, period)
    lo_c, hi_c = F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")
    return stored_rows(frame.where((F.col(L.DATETIME) >= lo_c) & (F.col(L.DATETIME) < hi_c)))


def all_period_signal_run(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Daily, hourly and one-minute bars in one job; each period and symbol is its own series.

    Each period is written to its own ``trade_signals_<period>`` table.
    """
    root = _default_warehouse(spark, warehouse)
    out = None
    for period, source in L.PERIOD_TABLES.items():
        run = run_signal_job(spark, read_bars(spark, data_dir, period), period, root, signal_table_name(source))
        part = run.table.drop(L.SIGNAL_ID).withColumn("period", F.lit(period))
        out = part if out is None else out.unionByName(part)
    return out.select("period", *L.STORED_COLUMNS)


def requested_signals(spark: SparkSession, data_dir: str, requests: DataFrame, period: str,
                      ingested_before: str | None = None) -> DataFrame:
    """Signal rows, with their market, of every symbol that a watchlist of ``period`` names.

    Each symbol is analysed once, over its full history, however many watchlists ask for it.
    ``ingested_before`` leaves out bars that arrived at that time or later.
    """
    wanted = requests.where(F.col("period") == F.lit(period)).select(L.SYMBOL).distinct()
    bars = read_bars(spark, data_dir, period).join(wanted, L.SYMBOL, "left_semi")
    bars = as_of(bars, ingested_before) if ingested_before else bars
    return analyze_bars(bars, period, columns=[L.MARKET] + L.RULE_INPUT_COLUMNS)


def for_watchlists(requests: DataFrame, rows: DataFrame, period: str) -> DataFrame:
    """``rows`` (with symbol and market) once for each watchlist of ``period`` that asks for them.

    A watchlist's market selects rows; one without a market takes every row of its symbols.
    """
    asked = requests.where(F.col("period") == F.lit(period)).select("watchlist_id", L.SYMBOL, "wl_market")
    return asked.join(rows, L.SYMBOL).where(
        F.col("wl_market").isNull() | (F.col("wl_market") == F.col(L.MARKET)))


def watchlist_signal_run(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Analyse the symbols each watchlist names, on the period table and market it selects.

    A bar has the same labels and scores in every watchlist of a period, and the
    period's signal table holds it once. Symbols without bars give no rows (see
    ``symbol_presence``).
    """
    root = _default_warehouse(spark, warehouse)
    requests = requested_symbols(read_table(spark, data_dir, "watchlists", WATCHLISTS_SCHEMA))
    out = None
    for period, source in L.PERIOD_TABLES.items():
        table = SignalTable(spark, f"{root}/watchlists", signal_table_name(source))
        table.create_if_absent()
        rows = requested_signals(spark, data_dir, requests, period)
        staged = table.stage(rows.select(L.MARKET, *L.STORED_COLUMNS), conform=False)
        table.upsert_staged(staged)
        part = for_watchlists(requests, staged, period).select("watchlist_id", *L.STORED_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def watchlist_alerts(spark: SparkSession, data_dir: str, since: str = "2026-12-01 00:00:00") -> DataFrame:
    """For each watchlist, the bars whose trade signal appeared, changed or vanished through bars that arrived from ``since`` on.

    Signals are compared once per symbol and bar; only the differences meet the watchlists.
    """
    requests = requested_symbols(read_table(spark, data_dir, "watchlists", WATCHLISTS_SCHEMA))
    key, out = [L.SYMBOL, L.DATETIME], None
    for period in L.PERIOD_TABLES:
        new, old = (requested_signals(spark, data_dir, requests, period, before).select(
            *key, L.MARKET, L.TRADE_SIGNAL, L.SIGNAL_STRENGTH) for before in (None, since))
        before, now, strength = (F.coalesce(c, F.lit(L.NO_SIGNAL)) for c in (
            f"old.{L.TRADE_SIGNAL}", f"new.{L.TRADE_SIGNAL}", f"new.{L.SIGNAL_STRENGTH}"))
        changed = new.alias("new").join(old.alias("old"), key, "full_outer").where(before != now).select(
            *key, F.coalesce(f"new.{L.MARKET}", f"old.{L.MARKET}").alias(L.MARKET),
            before.alias("old_signal"), now.alias("new_signal"), strength.alias("new_strength"))
        part = for_watchlists(requests, changed, period).select("watchlist_id", *key, "old_signal", "new_signal", "new_strength")
        out = part if out is None else out.unionByName(part)
    return out


def late_bar_recompute(spark: SparkSession, data_dir: str, cutoff: str = "2026-12-01 00:00:00",
                       warehouse: str | None = None) -> DataFrame:
    """Rows of the full daily run that are new or changed since the run as of ``cutoff``.

    Only symbols with rows ingested at or after the cut-off can change, and
    only from their earliest changed bar on; these are computed anew (with their whole history
    feeding the windows) and compared with what the table ``trade_signals_1d`` in ``warehouse`` holds from the run
    before. The changed rows are upserted into that table, which then equals the full
    run's. Where there is no such table yet, the run as of the cut-off is made up for first.
    """
    c = F.lit(cutoff).cast("timestamp_ntz")
    bars = read_bars(spark, data_dir, "1d")
    table = SignalTable(spark, _default_warehouse(spark, warehouse), signal_table_name("bars_1d"))
    if not table.exists():
        table.upsert(stored_rows(analyze_bars(as_of(bars, cutoff), "1d")))
    touched = (
        bars.where((F.col(L.INGESTED_AT) >= c) & F.col(L.DATETIME).isNotNull())
        .groupBy(L.SYMBOL).agg(F.min(L.DATETIME).alias("_since"))
    )
    full = stored_rows(analyze_bars(bars.join(touched.select(L.SYMBOL), L.SYMBOL, "left_semi"), "1d"))
    full_recent = (
        full.join(touched, L.SYMBOL).where(F.col(L.DATETIME) >= F.col("_since")).select(*L.STORED_COLUMNS))
    staged = table.stage(full_recent.exceptAll(table.read().select(*L.STORED_COLUMNS)))
    table.upsert_staged(staged)
    return staged


def signal_table_upsert(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge this run's daily results into the stored ``signal_history`` table, keeping ids."""
    root = _default_warehouse(spark, warehouse)
    history = read_table(spark, data_dir, SIGNAL_HISTORY, signal_table_schema(with_id=True))
    table = SignalTable(spark, root, SIGNAL_HISTORY)
    if not table.exists():
        table.load(history)
    rows = stored_rows(analyze_bars(read_bars(spark, data_dir, "1d"), "1d"))
    return table.upsert(rows)


def upsert_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: rows a merge of today's daily results into ``signal_history`` inserts, updates or keeps."""
    history = read_table(spark, data_dir, SIGNAL_HISTORY, signal_table_schema(with_id=True))
    rows = stored_rows(analyze_bars(read_bars(spark, data_dir, "1d"), "1d"))
    return change_summary(history, rows)


def wide_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All bar columns of every daily series row, then labels and scores (the wide export)."""
    bars = read_bars(spark, data_dir, "1d")
    frame = analyze_bars(bars, "1d", columns=L.BAR_COLUMNS)
    return frame.select(*wide_columns(bars.columns), CHUNK)


def signal_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the wide daily result as one CSV dataset and return it read back."""
    out = out_dir or new_run_folder(spark, "csv")
    return export_csv(wide_daily_rows(spark, data_dir).drop(CHUNK), out)


def signal_csv_per_symbol(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one time-ordered CSV output per symbol and return all of them read back."""
    out = out_dir or new_run_folder(spark, "csv-by-symbol")
    return export_csv_by_symbol(wide_daily_rows(spark, data_dir).drop(CHUNK), out)
