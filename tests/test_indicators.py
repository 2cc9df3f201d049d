"""Derived indicators against a brute-force computation along each whole series, for several slice lengths."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from candela.operators import indicators as I
from candela.sources.bars import bar_series, read_bars


def brute_force(pdf):
    """EMA12, EMA26 and Wilder RSI-14 per symbol, one row at a time."""
    out = {}
    for sym, g in pdf.sort_values(["symbol", "datetime"]).groupby("symbol"):
        e12 = e26 = prev = ag = al = None
        k, gains, losses = 0, [], []
        for when, c in zip(g.datetime, g.close_price):
            if c is None or (isinstance(c, float) and math.isnan(c)):
                out[(sym, when)] = (None, None, None)
                continue
            k += 1
            if e12 is None:
                e12 = e26 = c
            else:
                e12 = (2 / 13) * c + (1 - 2 / 13) * e12
                e26 = (2 / 27) * c + (1 - 2 / 27) * e26
            if prev is not None:
                d = c - prev
                if k <= 15:
                    gains.append(max(d, 0.0))
                    losses.append(max(-d, 0.0))
                if k == 15:
                    ag, al = sum(gains) / 14, sum(losses) / 14
                elif k > 15:
                    ag, al = (13 * ag + max(d, 0.0)) / 14, (13 * al + max(-d, 0.0)) / 14
            prev = c
            rsi = None
            if k >= 15:
                rsi = 50.0 if ag == 0 and al == 0 else 100.0 if al == 0 else 100 - 100 / (1 + ag / al)
            out[(sym, when)] = (e12, e26, rsi)
    return out


def close_enough(got, want):
    if got is None or want is None:
        return got is None and want is None
    return abs(got - want) <= 1e-12 * max(1.0, abs(want))


@pytest.mark.parametrize("chunk_days", [3650, 30])
def test_ema_and_rsi_match_sequential(spark, sf001, chunk_days):
    series = bar_series(read_bars(spark, sf001, "1d"), ["close_price"])
    expected = brute_force(series.toPandas())
    ema = I.ema_from_close(series, (12, 26), chunk_days).collect()
    rsi = I.wilder_rsi_from_close(series, 14, chunk_days).collect()
    assert len(ema) == len(rsi) == len(expected)
    for r in ema:
        e = expected[(r.symbol, r.datetime)]
        assert close_enough(r.ema12_calc, e[0]) and close_enough(r.ema26_calc, e[1])
    for r in rsi:
        assert close_enough(r.rsi_calc, expected[(r.symbol, r.datetime)][2])


def smoothed(values, alpha, state=None):
    """Exponential smoothing one value at a time; missing values stay missing and change nothing."""
    out = []
    for x in values:
        if math.isnan(x):
            out.append(math.nan)
            continue
        state = x if state is None else (1 - alpha) * state + alpha * x
        out.append(state)
    return pd.Series(out)


def all_indicators(g):
    """The indicators of one symbol's rows, except the RSI, from whole-series windows."""
    g = g.sort_values("datetime", ignore_index=True)
    high, low, close = g.high_price, g.low_price, g.close_price
    ranges = {n: (high.rolling(n).max(), low.rolling(n).min()) for n in (9, 14)}
    typical = (high + low + close) / 3
    mean = typical.rolling(20).mean()
    deviation = typical.rolling(20).apply(lambda v: abs(v - v.mean()).mean())
    g["ma5"], g["ma20"] = close.rolling(5).mean(), close.rolling(20).mean()
    spread = 2 * close.rolling(20).apply(lambda v: v.std(), raw=True)
    g["bb_upper"], g["bb_lower"] = g.ma20 + spread, g.ma20 - spread
    g["ema12"], g["ema26"] = smoothed(close, 2 / 13), smoothed(close, 2 / 27)
    g["dif"] = g.ema12 - g.ema26
    g["macd"] = smoothed(g.dif, 0.2)
    (hh, ll), (hh14, ll14) = ranges[9], ranges[14]
    g["k_value"] = smoothed((100 * (close - ll) / (hh - ll)).where(hh != ll), 1 / 3, 50.0)
    g["d_value"] = smoothed(g.k_value, 1 / 3, 50.0)
    g["cci"] = ((typical - mean) / (0.015 * deviation)).where(deviation > 1e-12)
    g["willr"] = (-100 * (hh14 - close) / (hh14 - ll14)).where(hh14 != ll14)
    g["mom"] = close - close.shift(10)
    return g


@pytest.mark.parametrize("chunk_days", [3650, 30])
def test_all_indicators_match_whole_series(spark, sf0001, chunk_days):
    series = bar_series(read_bars(spark, sf0001, "1d"), ["high_price", "low_price", "close_price", "volume"])
    expected = pd.concat([all_indicators(g) for _, g in series.toPandas().groupby("symbol")])
    got = I.indicators_from_bars(series, chunk_days).toPandas()
    assert len(got) == len(expected)
    both = got.merge(expected, on=["symbol", "datetime"], suffixes=("", "_expected"))
    assert len(both) == len(expected)
    for col in ["ma5", "ma20", "bb_upper", "bb_lower", "ema12", "ema26", "dif", "macd", "k_value", "d_value",
                "cci", "willr", "mom"]:
        pd.testing.assert_series_equal(both[col].astype(float), both[f"{col}_expected"], check_names=False,
                                       rtol=1e-8, atol=1e-8, obj=col)
