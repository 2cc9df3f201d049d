"""Indicators recomputed from raw bars: moving averages, EMA, Wilder RSI, KD, CCI, %R.

Window indicators (moving averages, bands, channels, momentum) are built-in
window aggregates. Exponential averages, Wilder smoothing and KD smoothing are
recursive: each value depends on the previous one, which no built-in window
expresses exactly. They all have the form

    e[seed] = seed value,  e[t] = (1 - alpha) * e[t-1] + alpha * x[t]

and are computed without ever putting a whole series in one task:

1. per (symbol, slice) ``applyInPandas`` gives the slice's response to entering
   at 0, and the weight ``(1 - alpha) ** rows`` an entering value keeps;
2. per symbol, a scan over the small per-slice table finds the value entering
   each slice;
3. per (symbol, slice), the recurrence runs from that value on.

Each group holds one slice (bounded by its calendar length) and is computed by
pandas' exponential weighting; only the per-slice summaries are gathered per symbol.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions import labels as L
from candela.functions.exprs import time_chunk
from candela.operators.series import CHUNK, DEFAULT_CHUNK_DAYS, series_position, windowed_over_chunks


@dataclass(frozen=True)
class Recurrence:
    """``out[t] = (1 - alpha) * out[t-1] + alpha * source[t]`` after position ``start``, seeded by ``seed``.

    Infinite source values are passed over, like missing ones.
    """

    out: str
    source: str
    alpha: float
    seed: str  # column holding the per-series seed (value at position ``start``)


# The functions below run on executors inside applyInPandas. They close over
# plain values only, so executors need nothing of this package installed.

def _slice_response(specs: list[tuple], start: int, symbol: str, chunk: str):
    def summarise(pdf):
        tail = pdf[pdf["_pos"] > start].sort_values("_pos")
        row = {symbol: pdf[symbol].iloc[0], chunk: int(pdf[chunk].iloc[0])}
        for out, source, alpha, _seed in specs:
            from_zero = pd.concat([pd.Series([0.0]), tail[source]]).ewm(alpha=alpha, adjust=False).mean()
            row[f"_A_{out}"] = (1 - alpha) ** len(tail)
            row[f"_B_{out}"] = from_zero.iloc[-1]
        return pd.DataFrame([row])
    return summarise


def _entering_values(specs: list[tuple], symbol: str, chunk: str):
    def scan(pdf):
        pdf = pdf.sort_values(chunk)
        result = {symbol: pdf[symbol], chunk: pdf[chunk]}
        for out, _source, _alpha, seed in specs:
            state, entering = pdf[seed].iloc[0], []
            for kept, response in zip(pdf[f"_A_{out}"], pdf[f"_B_{out}"]):  # one step a slice
                entering.append(state)
                state = kept * state + response
            result[f"_in_{out}"] = entering
        return pd.DataFrame(result)
    return scan


def _run_slice(specs: list[tuple], start: int, key_cols: list[str]):
    def run(pdf):
        pdf = pdf.sort_values("_pos", ignore_index=True)
        result = pdf[key_cols].copy()
        pos = pdf["_pos"]
        for out, source, alpha, _seed in specs:
            entering = pdf[f"_in_{out}"].iloc[0]
            steps = pdf[source].where(pos > start, entering)  # up to the seed's position the value stays
            values = pd.concat([pd.Series([entering]), steps]).ewm(alpha=alpha, adjust=False).mean().iloc[1:]
            result[out] = values.reset_index(drop=True).where(pos >= start)
        return result
    return run


def seeded_recurrences(rows: DataFrame, seeds: DataFrame, recs: Sequence[Recurrence], start: int,
                       keep: Sequence[str] = (L.DATETIME,), chunk_days: int = DEFAULT_CHUNK_DAYS["1d"]) -> DataFrame:
    """Run ``recs`` along each symbol's rows (ordered by ``_pos``, 1-based).

    ``rows`` carries ``symbol``, ``_pos``, each recurrence's source and ``keep``. It is read
    twice, so callers pass stored rows. ``seeds`` has the seed columns of each symbol; symbols
    without a row there have no result. The result has ``symbol``, ``keep`` and one column per
    recurrence (NULL before position ``start``).
    """
    key_cols = [L.SYMBOL, *keep]
    src = rows.withColumn(CHUNK, time_chunk(L.DATETIME, chunk_days))
    value_cols = sorted({r.source for r in recs})

    summary_schema = T.StructType(
        [T.StructField(L.SYMBOL, T.StringType()), T.StructField(CHUNK, T.LongType())]
        + [T.StructField(f"_{w}_{r.out}", T.DoubleType()) for r in recs for w in ("A", "B")])
    specs = [(r.out, r.source, r.alpha, r.seed) for r in recs]
    summaries = (
        src.select(L.SYMBOL, CHUNK, "_pos", *value_cols)
        .groupBy(L.SYMBOL, CHUNK).applyInPandas(_slice_response(specs, start, L.SYMBOL, CHUNK), summary_schema)
    )
    entering_schema = T.StructType(
        [T.StructField(L.SYMBOL, T.StringType()), T.StructField(CHUNK, T.LongType())]
        + [T.StructField(f"_in_{r.out}", T.DoubleType()) for r in recs])
    entering = (
        summaries.join(seeds, L.SYMBOL)
        .groupBy(L.SYMBOL).applyInPandas(_entering_values(specs, L.SYMBOL, CHUNK), entering_schema)
    )
    out_schema = T.StructType(
        [rows.schema[c] for c in key_cols] + [T.StructField(r.out, T.DoubleType()) for r in recs])
    return (
        src.join(entering, [L.SYMBOL, CHUNK])
        .groupBy(L.SYMBOL, CHUNK).applyInPandas(_run_slice(specs, start, key_cols), out_schema)
    )


def _positioned(series: DataFrame, value: str, chunk_days: int, first: int = 1) -> DataFrame:
    """Rows with a ``value``, numbered from ``first`` along each symbol's series of values; stored, so that all later passes read them."""
    rows = (
        series.where(F.col(value).isNotNull())
        .select(L.SYMBOL, L.DATETIME, value)
        .withColumn(CHUNK, time_chunk(L.DATETIME, chunk_days))
    )
    return series_position(rows, name="_idx").withColumn("_pos", F.col("_idx") + first).drop("_idx", CHUNK).checkpoint()


def _smoothed_from_first(pos: DataFrame, value: str, spans: dict[str, int], chunk_days: int) -> DataFrame:
    """Exponential averages of ``value``, named and sized by ``spans``, that start at each symbol's first value."""
    seeds = pos.where(F.col("_pos") == 1).select(L.SYMBOL, F.col(value).alias("_seed"))
    recs = [Recurrence(name, value, 2 / (n + 1), "_seed") for name, n in spans.items()]
    return seeded_recurrences(pos, seeds, recs, start=1, chunk_days=chunk_days)


def ema_from_close(series: DataFrame, spans: Sequence[int] = (12, 26),
                   chunk_days: int = DEFAULT_CHUNK_DAYS["1d"]) -> DataFrame:
    """``ema<n>_calc`` for each span: the first close, then ``a*close + (1-a)*previous``, ``a = 2/(n+1)``.

    Rows without a close get NULL and do not advance the recursion.
    """
    pos = _positioned(series, "close_price", chunk_days)
    out = _smoothed_from_first(pos, "close_price", {f"ema{n}_calc": n for n in spans}, chunk_days)
    return series.select(L.SYMBOL, L.DATETIME).join(out, [L.SYMBOL, L.DATETIME], "left")


def wilder_rsi_from_close(series: DataFrame, n: int = 14,
                          chunk_days: int = DEFAULT_CHUNK_DAYS["1d"]) -> DataFrame:
    """``rsi_calc``: Wilder's RSI of the closes, from the (n+1)-th close on.

    Changes are taken between consecutive closes (rows without a close are
    skipped). The first averages are the means of the first ``n`` gains and
    losses; then ``avg = ((n-1)*avg + current)/n``. RSI is 100 when only the
    average loss is 0 and 50 when both are.
    """
    out = _wilder_rsi(_positioned(series, "close_price", chunk_days), n, chunk_days)
    return series.select(L.SYMBOL, L.DATETIME).join(out, [L.SYMBOL, L.DATETIME], "left")


def _wilder_rsi(pos: DataFrame, n: int, chunk_days: int) -> DataFrame:
    # The previous close along the series of closes, also across slices.
    prev = windowed_over_chunks(
        pos, lambda df, w: df.withColumn("_prev", F.lag("close_price").over(w)),
        chunk_days=chunk_days, halo=1, fill_cols=())
    moves = (
        prev.withColumn("_d", F.col("close_price") - F.col("_prev"))
        .withColumn("_gain", F.greatest(F.col("_d"), F.lit(0.0)))
        .withColumn("_loss", F.greatest(-F.col("_d"), F.lit(0.0)))
        .drop(CHUNK).checkpoint()
    )
    # Seeds: means of the first n gains and losses, summed in series order.
    first = moves.where((F.col("_pos") >= 2) & (F.col("_pos") <= n + 1)).groupBy(L.SYMBOL).agg(
        F.array_sort(F.collect_list(F.struct("_pos", "_gain", "_loss"))).alias("_first"),
        F.count(F.lit(1)).alias("_k"))
    seeds = first.where(F.col("_k") == n).select(
        L.SYMBOL,
        (F.aggregate("_first", F.lit(0.0), lambda acc, s: acc + s["_gain"]) / n).alias("_seed_gain"),
        (F.aggregate("_first", F.lit(0.0), lambda acc, s: acc + s["_loss"]) / n).alias("_seed_loss"),
    )
    recs = [Recurrence("_avg_gain", "_gain", 1 / n, "_seed_gain"),
            Recurrence("_avg_loss", "_loss", 1 / n, "_seed_loss")]
    avgs = seeded_recurrences(moves, seeds, recs, start=n + 1, chunk_days=chunk_days)
    g, lo = F.col("_avg_gain"), F.col("_avg_loss")
    rsi = (
        F.when(g.isNull() | lo.isNull(), None)
        .when((lo == 0) & (g == 0), F.lit(50.0))
        .when(lo == 0, F.lit(100.0))
        .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / lo))
    )
    return avgs.select(L.SYMBOL, L.DATETIME, rsi.alias("rsi_calc"))


def _full_window_avg(c, n: int, w):
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(c).over(frame) == n, F.avg(c).over(frame))


def indicators_from_bars(series: DataFrame, chunk_days: int = DEFAULT_CHUNK_DAYS["1d"]) -> DataFrame:
    """The 14 indicator columns derived from open, high, low, close and volume.

    Textbook definitions: ma5/ma20 simple averages of closes; Bollinger bands
    ma20 +- 2 population deviations; ema12/ema26 seeded by the first close;
    dif = ema12 - ema26 and macd its 9-bar EMA (seeded by the first dif);
    14-bar Wilder RSI; 9-bar stochastic K and D (1/3 smoothing, seeded at 50);
    20-bar CCI (typical price, 0.015 times the mean deviation); 14-bar
    Williams %R; 10-bar momentum (close minus the close 10 bars earlier).
    A windowed value needs all the bars of its window. Rows are those of
    ``series`` (one per symbol and time).
    """
    def windows(df, w):
        close, high, low = F.col("close_price"), F.col("high_price"), F.col("low_price")
        tp = (high + low + close) / 3
        w20 = w.rowsBetween(-19, 0)
        w14 = w.rowsBetween(-13, 0)
        w9 = w.rowsBetween(-8, 0)
        sd20 = F.when(F.count(close).over(w20) == 20, F.stddev_pop(close).over(w20))
        hh14 = F.when(F.count(high).over(w14) == 14, F.max(high).over(w14))
        ll14 = F.when(F.count(low).over(w14) == 14, F.min(low).over(w14))
        hh9 = F.when(F.count(high).over(w9) == 9, F.max(high).over(w9))
        ll9 = F.when(F.count(low).over(w9) == 9, F.min(low).over(w9))
        tps = F.collect_list(tp).over(w20)
        return df.withColumns({
            "ma5": _full_window_avg(close, 5, w),
            "ma20": _full_window_avg(close, 20, w),
            "_sd20": sd20,
            "_tp": tp,
            "_tp_ma": _full_window_avg(tp, 20, w),
            "_tps": tps,
            "willr": F.try_divide(F.lit(-100.0) * (hh14 - close), hh14 - ll14),
            "_rsv": F.try_divide(F.lit(100.0) * (close - ll9), hh9 - ll9),
            "mom": close - F.lag(close, 10).over(w),
        })

    series = series.select(L.SYMBOL, L.DATETIME, "high_price", "low_price", "close_price").checkpoint()
    base = windowed_over_chunks(
        series, windows, chunk_days=chunk_days, halo=20, fill_cols=())
    mean_dev = F.aggregate("_tps", F.lit(0.0), lambda acc, x: acc + F.abs(x - F.col("_tp_ma"))) / 20
    base = base.withColumns({
        "bb_upper": F.col("ma20") + 2 * F.col("_sd20"),
        "bb_lower": F.col("ma20") - 2 * F.col("_sd20"),
        "cci": F.when(F.size("_tps") == 20, F.try_divide(F.col("_tp") - F.col("_tp_ma"), F.lit(0.015) * mean_dev)),
    }).drop("_sd20", "_tp", "_tp_ma", "_tps", CHUNK)

    closes = _positioned(series, "close_price", chunk_days)
    emas = _smoothed_from_first(closes, "close_price", {"ema12": 12, "ema26": 26}, chunk_days)
    rsi = _wilder_rsi(closes, 14, chunk_days).withColumnRenamed("rsi_calc", "rsi_14")
    out = base.join(emas, [L.SYMBOL, L.DATETIME], "left").join(rsi, [L.SYMBOL, L.DATETIME], "left")
    out = out.withColumn("dif", F.col("ema12") - F.col("ema26")).checkpoint(eager=True)

    # MACD signal line: 9-bar EMA of dif along rows that have a dif.
    macd = _smoothed_from_first(_positioned(out, "dif", chunk_days), "dif", {"macd": 9}, chunk_days)

    # Stochastic K and D: K = (2*K' + RSV)/3 and D = (2*D' + K)/3 from 50, along rows with an RSV.
    # Position 1 is a virtual seed row; with start=1 the seed is taken at the
    # (absent) position 1, so the first real row (position 2) already steps.
    rsvs = _positioned(out, "_rsv", chunk_days, first=2)
    fifty = rsvs.select(L.SYMBOL, F.lit(50.0).alias("_fifty")).distinct()
    ks = seeded_recurrences(rsvs, fifty, [Recurrence("k_value", "_rsv", 1 / 3, "_fifty")],
                            start=1, keep=(L.DATETIME, "_pos"), chunk_days=chunk_days).checkpoint()
    kd = seeded_recurrences(ks, fifty, [Recurrence("d_value", "k_value", 1 / 3, "_fifty")],
                            start=1, keep=(L.DATETIME, "k_value"), chunk_days=chunk_days)

    out = (
        out.join(macd, [L.SYMBOL, L.DATETIME], "left")
        .join(kd, [L.SYMBOL, L.DATETIME], "left")
        .drop("_rsv")
    )
    return out.select(L.SYMBOL, L.DATETIME, *L.BAR_INDICATOR_COLUMNS)
