"""Hand-derived cases for each rule, scoring and text parsing.

Each case is one small series built here, including odd rows (NULL, NaN,
gaps). Every case runs both with whole-series windows and with the sliced
windows (one-day slices, so halos cross slice borders on every bar).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions import labels as L
from candela.operators.scoring import add_scores
from candela.plans.signal_run import label_series
from candela.sources.bars import bar_series, current_deliveries, with_bar_time

NUM = L.RULE_INPUT_COLUMNS
SCHEMA = T.StructType(
    [T.StructField(L.SYMBOL, T.StringType()), T.StructField(L.DATETIME, T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in NUM]
)


def series_of(spark, rows: list[dict], symbol: str = "S1", gap_days: int = 1):
    base = dt.datetime(2024, 1, 1)
    data = []
    for i, r in enumerate(rows):
        vals = {c: None for c in NUM}
        vals.update({c: (None if v is None else float(v)) for c, v in r.items()})
        data.append((symbol, base + dt.timedelta(days=i * gap_days), *[vals[c] for c in NUM]))
    return spark.createDataFrame(data, SCHEMA)


def labels_of(spark, rows, column, chunk_days="auto", **kw):
    df = series_of(spark, rows, **kw)
    cd = 1 if chunk_days == "one" else chunk_days
    out = label_series(df, "1d", only=[column], chunk_days=cd).orderBy(L.DATETIME)
    return [r[column] for r in out.select(column).collect()]


CHUNKINGS = [None, "one"]


@pytest.mark.parametrize("chunking", CHUNKINGS)
@pytest.mark.parametrize("fast,slow,column,up,down", [
    ("ma5", "ma20", L.MA_CROSS, L.MA_BREAK_ABOVE, L.MA_BREAK_BELOW),
    ("dif", "macd", L.MACD_CROSS, L.MACD_GOLDEN_CROSS, L.MACD_DEATH_CROSS),
    ("ema12", "ema26", L.EMA_CROSS, L.EMA_GOLDEN_CROSS, L.EMA_DEATH_CROSS),
])
def test_crosses(spark, chunking, fast, slow, column, up, down):
    pairs = [(2, 1), (1, 1), (2, 1), (1, 1), (0, 1), (None, 1), (2, 1)]
    rows = [{fast: a, slow: b} for a, b in pairs]
    got = labels_of(spark, rows, column, chunking)
    assert got == ["", "", up, "", down, "", ""]


@pytest.mark.parametrize("chunking", CHUNKINGS)
def test_bollinger_and_support(spark, chunking):
    rows = [{"close_price": 110.0, "bb_lower": 90.0, "bb_upper": 110.0},
            {"close_price": 120.0, "bb_lower": 90.0, "bb_upper": 110.0},
            {"close_price": 80.0, "bb_lower": 90.0, "bb_upper": 110.0}]
    assert labels_of(spark, rows, L.BB_SIGNAL, chunking) == ["", L.BB_ABOVE_UPPER, L.BB_BELOW_LOWER]
    rows = [{"close_price": 100.0, "bb_lower": 99.0, "bb_upper": 101.0},
            {"close_price": 120.0, "bb_lower": 90.0, "bb_upper": 110.0},
            {"close_price": 100.0, "bb_lower": 90.0, "bb_upper": 110.0}]
    assert labels_of(spark, rows, L.SR_SIGNAL, chunking) == [L.SR_NEAR_SUPPORT, L.SR_NEAR_RESISTANCE, ""]


def test_trend_treats_missing_as_bearish(spark):
    rows = [{"close_price": 11.0, "ma20": 10.0}, {"close_price": 10.0, "ma20": 10.0},
            {"close_price": 10.0, "ma20": None}, {"close_price": float("nan"), "ma20": 10.0}]
    df = series_of(spark, rows)
    # NaN must be read as NULL first, as the bar series does.
    df = df.withColumn("close_price", F.nanvl("close_price", F.lit(None).cast("double")))
    out = label_series(df, "1d", only=[L.TREND]).orderBy(L.DATETIME).collect()
    assert [r[L.TREND] for r in out] == [L.TREND_BULLISH] + [L.TREND_BEARISH] * 3


@pytest.mark.parametrize("chunking", CHUNKINGS)
def test_macd_divergence(spark, chunking):
    bottom = [{"close_price": 10.0, "dif": -2.0}] * 10 + [{"close_price": 9.0, "dif": -1.0}]
    assert labels_of(spark, bottom, L.MACD_DIV, chunking)[-1] == L.DIV_BOTTOM
    top = [{"close_price": 10.0, "dif": 2.0}] * 10 + [{"close_price": 11.0, "dif": 1.0}]
    assert labels_of(spark, top, L.MACD_DIV, chunking)[-1] == L.DIV_TOP
    assert labels_of(spark, bottom[1:], L.MACD_DIV, chunking)[-1] == ""
    holed = [dict(r) for r in bottom]
    holed[4]["dif"] = None
    assert labels_of(spark, holed, L.MACD_DIV, chunking)[-1] == ""


@pytest.mark.parametrize("chunking", CHUNKINGS)
def test_return_anomaly(spark, chunking):
    rows = [{"close_price": 100.0}] * 20 + [{"close_price": 110.0}]
    # Nineteen zero returns and 0.1: z is about 4.249 on row 21.
    assert labels_of(spark, rows, L.ANOMALY, chunking) == [""] * 20 + [L.ANOMALY_LABEL]
    # With only nineteen lead rows the window holds nineteen returns: no z.
    assert labels_of(spark, rows[1:], L.ANOMALY, chunking)[-1] == ""
    rows = [{"close_price": 100.0 + (i % 2) * 0.5} for i in range(21)] + [{"close_price": 200.0}]
    assert labels_of(spark, rows, L.ANOMALY, chunking)[-1] == L.ANOMALY_LABEL
    zeros = [{"close_price": 0.0}] * 20 + [{"close_price": 1.0}]
    assert set(labels_of(spark, zeros, L.ANOMALY, chunking)) == {""}


@pytest.mark.parametrize("chunking", CHUNKINGS)
def test_return_anomaly_carries_closes_across_long_gaps(spark, chunking):
    # A NULL close takes the last earlier close, however far back it is.
    rows = [{"close_price": 100.0 + (i % 2) * 0.5} for i in range(21)]
    rows += [{"close_price": None}] * 30 + [{"close_price": 200.0}]
    got = labels_of(spark, rows, L.ANOMALY, chunking)
    assert got[-1] == L.ANOMALY_LABEL


@pytest.mark.parametrize("chunking", CHUNKINGS)
def test_rsi_kd_cci_willr_mom(spark, chunking):
    rsi = [30, 35, 35.01, 64.99, 65, 70, None]
    assert labels_of(spark, [{"rsi_14": v} for v in rsi], L.RSI_SIGNAL, chunking) == [
        L.RSI_OVERSOLD, L.RSI_NEAR_OVERSOLD, "", "", L.RSI_NEAR_OVERBOUGHT, L.RSI_OVERBOUGHT, ""]
    kd = [(81, 85), (90, 85), (50, 60), (80, 79), (10, 19)]
    assert labels_of(spark, [{"k_value": k, "d_value": d} for k, d in kd], L.KD_SIGNAL, chunking) == [
        L.KD_OVERBOUGHT, L.KD_OVERBOUGHT, L.KD_CROSS_DOWN, L.KD_CROSS_UP, L.KD_OVERSOLD]
    cci = [-5, 150, 150, -100, -100, 0, 1]
    assert labels_of(spark, [{"cci": v} for v in cci], L.CCI_SIGNAL, chunking) == [
        "", L.CCI_CROSS_UP, L.CCI_OVERBOUGHT, L.CCI_CROSS_DOWN, L.CCI_OVERSOLD, "", L.CCI_CROSS_UP]
    willr = [-20, -20.01, -79.99, -80]
    assert labels_of(spark, [{"willr": v} for v in willr], L.WILLR_SIGNAL, chunking) == [
        L.WILLR_OVERBOUGHT, "", "", L.WILLR_OVERSOLD]
    mom = [1, 0, -1, 0, 1]
    assert labels_of(spark, [{"mom": v} for v in mom], L.MOM_SIGNAL, chunking) == [
        "", "", L.MOM_TURN_NEGATIVE, "", L.MOM_TURN_POSITIVE]


@pytest.mark.parametrize("chunking", CHUNKINGS)
def test_volume_spike(spark, chunking):
    assert labels_of(spark, [{"volume": 10.0}, {"volume": 30.0}], L.VOLUME_ANOMALY, chunking) == ["", ""]
    assert labels_of(spark, [{"volume": 10.0}, {"volume": 31.0}], L.VOLUME_ANOMALY, chunking) == ["", L.VOLUME_SPIKE]


def _scored(spark, labels: dict):
    row = {c: "" for c in L.LABEL_COLUMNS_RULE_ORDER}
    row.update(labels)
    df = spark.createDataFrame([row])
    return add_scores(df).first()


def test_scores_follow_double_addition_order(spark):
    r = _scored(spark, {L.MACD_CROSS: L.MACD_GOLDEN_CROSS, L.VOLUME_ANOMALY: L.VOLUME_SPIKE,
                        L.CCI_SIGNAL: L.CCI_OVERSOLD, L.TREND: L.TREND_BEARISH})
    assert r[L.BUY_SIGNALS] == 2.9999999999999996 and r[L.SELL_SIGNALS] == 0.5
    assert r[L.TRADE_SIGNAL] == ""
    r = _scored(spark, {L.MACD_CROSS: L.MACD_DEATH_CROSS, L.RSI_SIGNAL: L.RSI_OVERBOUGHT,
                        L.TREND: L.TREND_BEARISH, L.CCI_SIGNAL: L.CCI_OVERBOUGHT})
    assert r[L.SELL_SIGNALS] == 3.9999999999999996
    assert r[L.TRADE_SIGNAL] == L.SELL and r[L.SIGNAL_STRENGTH] == "空頭4.0分"


def test_sell_side_wins_over_strong_buy(spark):
    r = _scored(spark, {L.MA_CROSS: L.MA_BREAK_ABOVE, L.MACD_DIV: L.DIV_BOTTOM, L.TREND: L.TREND_BULLISH,
                        L.MACD_CROSS: L.MACD_DEATH_CROSS, L.RSI_SIGNAL: L.RSI_OVERBOUGHT,
                        L.MOM_SIGNAL: L.MOM_TURN_NEGATIVE})
    assert r[L.BUY_SIGNALS] == 4.0 and abs(r[L.SELL_SIGNALS] - 3.2) < 1e-9
    assert r[L.TRADE_SIGNAL] == L.SELL and r[L.SIGNAL_STRENGTH] == "空頭3.2分"


def test_strength_text_rounds_like_python(spark):
    from candela.functions.exprs import one_decimal
    vals = [3.25, 3.15, 0.05, 1234.25, 4.35]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "x double")
           .select(one_decimal("x")).collect()]
    assert got == [f"{v:.1f}" for v in vals]


def test_hourly_time_text_parses_strictly(spark):
    # Made-up bar-time texts, covering both accepted forms and rejected ones.
    texts = ["2024-01-02 09:00:00", "2024-01-02T09:00:00", "not a date", "", "  ", "N/A", None,
             "0000-00-00 00:00:00", "2023-02-29 10:00:00", " 2024-01-02 09:00:00", "2024-1-02 09:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "datetime string")
    got = [r["bar_time"] for r in with_bar_time(df).collect()]
    assert got[0] == got[1] == dt.datetime(2024, 1, 2, 9)
    assert all(v is None for v in got[2:])


def test_dedup_prefers_latest_then_space_form(spark):
    schema = ("symbol string, market string, datetime string, close_price double, volume double, "
              "ingested_at timestamp_ntz")
    t1, t2 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11)
    rows = [("A", "m", "2024-01-02 09:00:00", 1.0, 1.0, t1),
            ("A", "m", "2024-01-02T09:00:00", 2.0, 1.0, t2),
            ("A", "m", "2024-01-02 09:00:00", 3.0, 1.0, t2),
            ("A", "m", "2024-01-02 09:00:00", 3.0, 1.0, t2),
            ("A", "m", "junk", 9.0, 1.0, t2)]
    out = current_deliveries(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 1 and out[0]["close_price"] == 3.0


def test_symbols_do_not_affect_each_other(spark):
    a = series_of(spark, [{"ma5": float(i % 3), "ma20": 1.0, "close_price": 10.0 + i} for i in range(40)], "A")
    b = series_of(spark, [{"ma5": float((i + 1) % 3), "ma20": 1.0, "close_price": 20.0 - i} for i in range(40)], "B")
    both = label_series(a.unionByName(b), "1d", chunk_days=7).where(F.col(L.SYMBOL) == "A")
    alone = label_series(a, "1d", chunk_days=None)
    cols = [L.SYMBOL, L.DATETIME] + L.LABEL_COLUMNS_RULE_ORDER
    assert both.select(*cols).exceptAll(alone.select(*cols)).count() == 0
    assert both.count() == 40


def test_series_drops_null_times_and_reads_nan_as_null(spark):
    schema = "symbol string, market string, datetime timestamp_ntz, close_price double, ingested_at timestamp_ntz"
    t = dt.datetime(2024, 1, 1)
    rows = [("A", "m", t, float("nan"), t), ("A", "m", None, 1.0, t)]
    out = bar_series(spark.createDataFrame(rows, schema), columns=["close_price"]).collect()
    assert len(out) == 1 and out[0]["close_price"] is None
