"""Analysis jobs over daily (or other period) bars: single rules, scoring variants, reports.

Every job reads the bar tables from ``data_dir`` and returns a lazy
DataFrame; nothing is collected to the driver except the small, bounded
weight-set configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.operators import indicators, reports
from candela.operators.series import DEFAULT_CHUNK_DAYS
from candela.operators.scoring import (
    ExtraRule,
    add_scores,
    class_counts_under_weight_sets,
    score_under_weight_sets,
)
from candela.plans.signal_jobs import for_watchlists, requested_signals
from candela.plans.signal_run import analyze_bars, clean_series, label_series
from candela.sources.bars import (
    WATCHLISTS_SCHEMA,
    WEIGHT_SETS_SCHEMA,
    bar_series,
    read_bars,
    read_table,
)
from candela.sources.watchlists import requested_symbols, symbol_presence


def daily_series(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The daily series: current delivery of each (symbol, datetime), NaN as NULL."""
    return bar_series(read_bars(spark, data_dir, "1d"), columns)


def daily_rule_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series prepared for the rules' windows (see ``clean_series``)."""
    return clean_series(read_bars(spark, data_dir, "1d"), "1d")


def daily_signals(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Labels, scores and classes of every daily series row, default parameters."""
    return analyze_bars(read_bars(spark, data_dir, "1d"), "1d", columns=columns)


def _rule_job(label: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        labelled = label_series(daily_rule_series(spark, data_dir), "1d", only=[label])
        return labelled.select(L.SYMBOL, L.DATETIME, label)

    job.__name__ = label.lower()
    job.__doc__ = f"Label every daily bar with the {label} rule (one row per series row)."
    return job


ma_cross = _rule_job(L.MA_CROSS)
bollinger_break = _rule_job(L.BB_SIGNAL)
macd_cross = _rule_job(L.MACD_CROSS)
trend = _rule_job(L.TREND)
macd_divergence = _rule_job(L.MACD_DIV)
return_anomaly = _rule_job(L.ANOMALY)
rsi_zone = _rule_job(L.RSI_SIGNAL)
kd_signal = _rule_job(L.KD_SIGNAL)
support_resistance = _rule_job(L.SR_SIGNAL)
volume_spike = _rule_job(L.VOLUME_ANOMALY)
ema_cross = _rule_job(L.EMA_CROSS)
cci_signal = _rule_job(L.CCI_SIGNAL)
willr_zone = _rule_job(L.WILLR_SIGNAL)
momentum_turn = _rule_job(L.MOM_SIGNAL)


def trade_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy and sell scores, class and strength text of every daily bar."""
    return daily_signals(spark, data_dir).select(
        L.SYMBOL, L.DATETIME, L.BUY_SIGNALS, L.SELL_SIGNALS, L.TRADE_SIGNAL, L.SIGNAL_STRENGTH)


def custom_rule_scoring(spark: SparkSession, data_dir: str, min_score: float = 2.5,
                        extra: tuple[ExtraRule, ...] = (
                            ExtraRule("buy", L.SR_SIGNAL, L.SR_NEAR_SUPPORT, 0.5),
                            ExtraRule("sell", L.SR_SIGNAL, L.SR_NEAR_RESISTANCE, 0.5),
                        )) -> DataFrame:
    """Scores with user rules appended to each side's sum and a chosen minimum score."""
    labelled = label_series(daily_rule_series(spark, data_dir), "1d")
    return add_scores(labelled, None, min_score, extra).select(
        L.SYMBOL, L.DATETIME, L.BUY_SIGNALS, L.SELL_SIGNALS, L.TRADE_SIGNAL, L.SIGNAL_STRENGTH)


def custom_weight_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores, class and strength of every daily bar under each named weight set."""
    labelled = label_series(daily_rule_series(spark, data_dir), "1d")
    weights = read_table(spark, data_dir, "weight_sets", WEIGHT_SETS_SCHEMA)
    return score_under_weight_sets(labelled, weights)


def weight_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and shares of daily bars per named weight set."""
    labelled = label_series(daily_rule_series(spark, data_dir), "1d")
    weights = read_table(spark, data_dir, "weight_sets", WEIGHT_SETS_SCHEMA)
    return reports.class_shares(class_counts_under_weight_sets(labelled, weights), ("weight_set",))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the class mix of daily bars changes with the minimum score."""
    return reports.threshold_sweep(daily_signals(spark, data_dir))


def conflicting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars qualifying as both buy and sell (the sell side wins)."""
    return reports.conflicting_scores(daily_signals(spark, data_dir))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each label of each rule fires over all daily bars."""
    return reports.label_counts(daily_signals(spark, data_dir))


def signal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: daily bars, bars with a trade signal and their share."""
    return reports.signal_coverage(daily_signals(spark, data_dir))


def signal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: count and share of each trade class among its daily bars."""
    return reports.signal_distribution(daily_signals(spark, data_dir))


def strength_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and side: bars, mean and maximum score of buy-class and sell-class bars."""
    return reports.strength_stats(daily_signals(spark, data_dir))


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: its three most recent daily bars with a trade signal."""
    return reports.latest_signals(daily_signals(spark, data_dir))


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table coverage and strength for each bar table."""
    out = None
    for period, table in L.PERIOD_TABLES.items():
        rows = analyze_bars(read_bars(spark, data_dir, period), period)
        part = reports.overall_summary(rows).select(F.lit(table).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def signal_coverage_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar table and symbol: bars, bars with a trade signal and their share."""
    out = None
    for period, table in L.PERIOD_TABLES.items():
        rows = analyze_bars(read_bars(spark, data_dir, period), period)
        part = reports.signal_coverage(rows).select(F.lit(table).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def market_signal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each trade class per market over daily bars ('' included)."""
    rows = daily_signals(spark, data_dir, columns=[L.MARKET] + L.RULE_INPUT_COLUMNS)
    return reports.signal_distribution(rows, group=(L.MARKET,), include_empty=True)


def daily_signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market breadth per trading day: symbols and buys, strong buys, sells, strong sells."""
    return reports.daily_signal_counts(daily_signals(spark, data_dir))


def latest_signal_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's most recent daily bar with its class and scores."""
    cols = [L.SYMBOL, L.DATETIME, "close_price", L.TRADE_SIGNAL, L.SIGNAL_STRENGTH, L.BUY_SIGNALS, L.SELL_SIGNALS]
    return reports.latest_row_per_key(daily_signals(spark, data_dir), cols).select(*cols)


def score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of buy and sell scores per market."""
    rows = daily_signals(spark, data_dir, columns=[L.MARKET] + L.RULE_INPUT_COLUMNS)
    return reports.score_percentiles(rows)


def distinct_signal_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate count of distinct symbols with a minute-bar trade signal per day."""
    rows = analyze_bars(read_bars(spark, data_dir, "1m"), "1m")
    return reports.distinct_signal_symbols(rows)


def watchlist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watchlist: symbols requested and found, and how many of their bars signal.

    Bars are counted per symbol and market first; only those counts meet the requests.
    """
    wl = read_table(spark, data_dir, "watchlists", WATCHLISTS_SCHEMA)
    presence = symbol_presence(wl, {p: read_bars(spark, data_dir, p) for p in L.PERIOD_TABLES})
    found = presence.groupBy("watchlist_id").agg(
        F.count(F.lit(1)).alias("requested"),
        F.count(F.when(F.col("present"), 1)).alias("found"),
    )
    requests = requested_symbols(wl)
    runs = None
    for period in L.PERIOD_TABLES:
        counts = requested_signals(spark, data_dir, requests, period).groupBy(L.SYMBOL, L.MARKET).agg(
            F.count(F.lit(1)).alias("bars"),
            F.count(F.when(reports.has_signal(), 1)).alias("signal_bars"),
            F.count(F.when(reports.is_buy(), 1)).alias("buy_bars"),
            F.count(F.when(reports.is_sell(), 1)).alias("sell_bars"),
        )
        part = for_watchlists(requests, counts, period)
        runs = part if runs is None else runs.unionByName(part)
    counted = ["bars", "signal_bars", "buy_bars", "sell_bars"]
    runs = runs.groupBy("watchlist_id").agg(*[F.sum(c).alias(c) for c in counted])
    out = wl.select("watchlist_id").join(found, "watchlist_id", "left").join(runs, "watchlist_id", "left")
    return out.select("watchlist_id", *[
        F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["requested", "found", *counted]
    ])


def ema_from_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12- and 26-bar exponential averages of each daily series, recomputed from its closes."""
    return indicators.ema_from_close(daily_series(spark, data_dir, columns=["close_price"]), (12, 26))


def wilder_rsi_from_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 14-bar Wilder RSI of each daily series, recomputed from its closes."""
    return indicators.wilder_rsi_from_close(daily_series(spark, data_dir, columns=["close_price"]), 14)


def indicators_from_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 14 indicator columns derived from raw bars, for every bar table and symbol."""
    cols = ["high_price", "low_price", "close_price", "volume"]
    out = None
    for period in L.PERIOD_TABLES:
        series = bar_series(read_bars(spark, data_dir, period), cols)
        part = indicators.indicators_from_bars(series, DEFAULT_CHUNK_DAYS[period]).select(
            F.lit(period).alias("period"), "*")
        out = part if out is None else out.unionByName(part)
    return out
