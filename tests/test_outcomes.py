"""Trades, fitted weights and derived indicators against hand-made cases and direct solutions."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.operators.indicators import indicators_from_bars
from candela.operators.outcomes import confirmed_by_daily_trend, fitted_weights, forward_returns, signal_trades
from candela.plans import outcome_jobs, outcome_sql
from candela.plans.signal_run import clean_series, signal_frame, stored_rows
from candela.sources.bars import bar_series, read_bars
from tests.conftest import normalise
from tests.test_against_reference_sql import duck


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def test_trades_alternate_and_wait_for_an_opening_price(spark):
    bars = [
        ("A", 1, 9.0, L.SELL), ("A", 2, 9.0, L.BUY), ("A", 3, None, L.STRONG_BUY), ("A", 4, 0.0, ""),
        ("A", 5, 10.0, L.SELL), ("A", 6, 12.0, L.SELL), ("A", 7, 8.0, L.BUY), ("A", 8, 16.0, ""),
        ("B", 1, None, L.BUY), ("B", 2, None, L.SELL), ("B", 3, 5.0, L.BUY),  # bought and sold at one price
    ]
    signals = spark.createDataFrame(
        [(s, day(d), o, t) for s, d, o, t in bars],
        "symbol string, datetime timestamp_ntz, open_price double, Trade_Signal string")
    expected = [
        ("A", day(2), day(5), 10.0, day(5), day(6), 12.0, 12.0 / 10.0 - 1),
        ("A", day(7), day(8), 16.0, None, None, None, None),
        ("B", day(1), day(3), 5.0, day(2), day(3), 5.0, 0.0),
    ]
    for chunk_days in (1, 3, 3650):
        assert normalise(signal_trades(signals, chunk_days).collect()) == normalise(expected)
    assert signal_trades(signals.limit(0)).count() == 0


def test_fitted_weights_equal_a_direct_solution(spark, sf001):
    rows = duck(sf001).execute(outcome_sql.FIVE_BAR_RETURNS).fetchall()
    names = [*L.LABEL_COLUMNS_RULE_ORDER, L.TRADE_SIGNAL]
    keys = list(L.DEFAULT_WEIGHTS)
    x = np.zeros((len(rows), len(keys)))
    for i, row in enumerate(rows):
        found = dict(zip(names, row[1:]))
        for rules, sign in ((L.BUY_RULES, 1), (L.SELL_RULES, -1)):
            for column, label, key in rules:
                if found[column] == label:
                    x[i, keys.index(key)] = sign
    y = np.array([r[0] for r in rows])
    # The penalty as extra observations of 0, the intercept as a column without one.
    a = np.vstack([np.hstack([np.ones((len(rows), 1)), x]), np.hstack([np.zeros((len(keys), 1)), np.eye(len(keys))])])
    direct = np.linalg.lstsq(a, np.concatenate([y, np.zeros(len(keys))]), rcond=None)[0][1:]
    got = {r.weight_key: r for r in outcome_jobs.score_weight_fit(spark, sf001).collect()}
    assert set(got) == set(keys)
    for i, key in enumerate(keys):
        assert abs(got[key].coefficient - direct[i]) < 1e-10
        assert got[key].bars == np.count_nonzero(x[:, i])


def test_weights_without_returns_are_zero(spark, sf0001):
    series = clean_series(read_bars(spark, sf0001, "1d").limit(0), "1d")
    fitted = fitted_weights(forward_returns(series, (5,))).collect()
    assert len(fitted) == 13 and all(r.coefficient == 0 and r.bars == 0 for r in fitted)


def test_forward_returns_do_not_depend_on_slices(spark, sf0001):
    bars = read_bars(spark, sf0001, "1d")
    whole = forward_returns(clean_series(bars, "1d"))
    sliced = forward_returns(clean_series(bars, "1d", chunk_days=7), chunk_days=7)
    assert whole.count() > 0 and normalise(whole.collect()) == normalise(sliced.collect())


def test_a_bar_of_the_same_day_confirms_nothing(spark):
    daily = spark.createDataFrame(
        [("A", day(1), L.TREND_BULLISH, L.BUY), ("A", day(9), L.TREND_BEARISH, "")],
        "symbol string, datetime timestamp_ntz, Trend string, Trade_Signal string")
    hours = [("A", day(1), L.BUY), ("A", day(9), L.BUY), ("A", day(10), L.BUY), ("A", day(11), ""), ("a", day(9), L.SELL)]
    signals = spark.createDataFrame(hours, "symbol string, datetime timestamp_ntz, Trade_Signal string")
    expected = [
        ("A", day(1), L.BUY, None, None, None, None),
        ("A", day(9), L.BUY, day(1), L.TREND_BULLISH, L.BUY, True),
        ("A", day(10), L.BUY, day(9), L.TREND_BEARISH, "", False),
        ("a", day(9), L.SELL, None, None, None, None),
    ]
    for chunk_days in (1, 365):
        assert normalise(confirmed_by_daily_trend(signals, daily, chunk_days).collect()) == normalise(expected)


def test_signals_from_prices_ignore_vendor_indicators(spark, sf0001):
    root = tempfile.mkdtemp(prefix="candela-ohlcv-")
    got = outcome_jobs.ohlcv_signal_run(spark, sf0001, root)
    # The same rules over a table whose vendor columns hold the derived values.
    series = bar_series(read_bars(spark, sf0001, "1d"), ["high_price", "low_price", "close_price", "volume"])
    derived = indicators_from_bars(series).select(
        L.SYMBOL, L.DATETIME, *[F.round(c, 8).alias(c) for c in L.BAR_INDICATOR_COLUMNS])
    expected = stored_rows(signal_frame(series.join(derived, [L.SYMBOL, L.DATETIME]), "1d"))
    first = normalise(got.collect())
    assert len(first) > 0 and first == normalise(expected.collect())
    assert normalise(outcome_jobs.ohlcv_signal_run(spark, sf0001, root).collect()) == first
