"""Jobs that judge signals by what followed, and jobs that build their own inputs.

Each takes the folder holding the Parquet tables; those that store results write
to ``warehouse``, or else to a fresh folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.operators import outcomes, rollup
from candela.operators.indicators import indicators_from_bars
from candela.operators.rules import RuleParams
from candela.operators.series import CHUNK
from candela.plans.signal_run import analyze_bars, clean_series, signal_frame, stored_rows
from candela.sinks.signal_table import SignalTable
from candela.sinks.storage import new_run_folder
from candela.sources.bars import bar_series, read_bars

# The indicators derived from prices and volume, and the rules that read them.
DERIVED = {c: f"derived_{c}" for c in L.BAR_INDICATOR_COLUMNS}
DERIVED_PARAMS = RuleParams(
    ma_short_column=DERIVED["ma5"], ma_long_column=DERIVED["ma20"],
    upper_band_column=DERIVED["bb_upper"], lower_band_column=DERIVED["bb_lower"],
    dif_column=DERIVED["dif"], macd_column=DERIVED["macd"],
    ema_short_column=DERIVED["ema12"], ema_long_column=DERIVED["ema26"],
    rsi_column=DERIVED["rsi_14"], k_column=DERIVED["k_value"], d_column=DERIVED["d_value"],
    cci_column=DERIVED["cci"], willr_column=DERIVED["willr"], momentum_column=DERIVED["mom"],
)


def label_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """How daily prices moved 1, 5 and 20 bars after each label and trade class."""
    series = clean_series(read_bars(spark, data_dir, "1d"), "1d")
    return outcomes.returns_by_label(outcomes.forward_returns(series))


def score_weight_fit(spark: SparkSession, data_dir: str, horizon: int = 5) -> DataFrame:
    """What each score weight is worth: its coefficient for the return of the next ``horizon`` daily bars."""
    series = clean_series(read_bars(spark, data_dir, "1d"), "1d")
    return outcomes.fitted_weights(outcomes.forward_returns(series, (horizon,)))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trades that follow the daily signals, with prices and returns."""
    bars = read_bars(spark, data_dir, "1d")
    return outcomes.signal_trades(analyze_bars(bars, "1d", columns=["open_price", *L.RULE_INPUT_COLUMNS]))


def portfolio_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, growth and drawdown of a portfolio that follows the daily signals, for each bar time."""
    bars = read_bars(spark, data_dir, "1d")
    rows = analyze_bars(bars, "1d", columns=["open_price", *L.RULE_INPUT_COLUMNS]).select(
        L.SYMBOL, L.DATETIME, "open_price", "close_price", L.TRADE_SIGNAL).checkpoint()
    return outcomes.portfolio_equity(rows, outcomes.signal_trades(rows))


def daily_trend_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hourly trade signal against its symbol's last finished daily bar."""
    hourly, daily = (analyze_bars(read_bars(spark, data_dir, p), p) for p in ("1h", "1d"))
    return outcomes.confirmed_by_daily_trend(hourly, daily)


def minute_bar_rollup(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Hourly and daily bars built from the minute feed, each period in a table of its own.

    Daily bars are built from the stored hourly ones. ``warehouse`` must not hold
    the two tables yet.
    """
    root = warehouse or new_run_folder(spark, "rollup")
    minutes = clean_series(read_bars(spark, data_dir, "1m"), "1m", L.BAR_PRICE_COLUMNS)
    out = None
    source = minutes
    for period, start in (("1h", rollup.hour_start()), ("1d", rollup.day_start())):
        path = f"{root}/minute_rollup_{period}"
        rollup.roll_up(source, start).drop(CHUNK).write.mode("errorifexists").parquet(path)
        source = spark.read.parquet(path)
        part = source.select(F.lit(period).alias("period"), L.SYMBOL, L.DATETIME, *L.BAR_PRICE_COLUMNS,
                             rollup.MINUTE_BARS)
        out = part if out is None else out.unionByName(part)
    return out


def ohlcv_signal_run(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The daily signal job for a feed of prices and volume only; its indicators are derived here.

    Results are upserted into ``trade_signals_ohlcv_1d``, apart from those of vendor indicators.
    """
    prices = ["high_price", "low_price", "close_price", "volume"]
    series = bar_series(read_bars(spark, data_dir, "1d"), prices).checkpoint()
    derived = indicators_from_bars(series).select(
        L.SYMBOL, L.DATETIME, *[F.round(c, 8).alias(name) for c, name in DERIVED.items()])
    inputs = series.join(derived, [L.SYMBOL, L.DATETIME]).checkpoint()
    table = SignalTable(spark, warehouse or new_run_folder(spark, "warehouse"), "trade_signals_ohlcv_1d")
    table.create_if_absent()
    return table.upsert(stored_rows(signal_frame(inputs, "1d", params=DERIVED_PARAMS))).drop(L.SIGNAL_ID)
