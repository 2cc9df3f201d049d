"""Summary reports over scored signal rows.

Each report is a grouped aggregate (map-side combined before any shuffle) or
a small window over already aggregated rows. Per-symbol "latest N" reports
first keep the latest N rows of every (symbol, slice) and only then rank per
symbol, so a symbol with a very long history is never ranked in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.operators.scoring import trade_class
from candela.operators.series import CHUNK


def has_signal() -> Column:
    return F.col(L.TRADE_SIGNAL) != F.lit(L.NO_SIGNAL)


def is_buy() -> Column:
    return F.col(L.TRADE_SIGNAL).isin(*L.BUY_CLASSES)


def is_sell() -> Column:
    return F.col(L.TRADE_SIGNAL).isin(*L.SELL_CLASSES)


def _pct(part: Column, whole: Column) -> Column:
    return F.try_divide(F.lit(100.0) * part, whole.cast("double"))


def signal_coverage(rows: DataFrame, group: Sequence[str] = (L.SYMBOL,)) -> DataFrame:
    """Bars, bars with a trade signal and their percentage, per group (or overall)."""
    g = list(group)
    return rows.groupBy(*g).agg(
        F.count(F.lit(1)).alias("total_bars"),
        F.count(F.when(has_signal(), 1)).alias("signal_bars"),
    ).withColumn("signal_pct", _pct(F.col("signal_bars"), F.col("total_bars")))


def signal_distribution(rows: DataFrame, group: Sequence[str] = (L.SYMBOL,),
                        include_empty: bool = False) -> DataFrame:
    """Count and share of each trade class per group; all bars form the denominator."""
    g = list(group)
    counts = rows.groupBy(*g, L.TRADE_SIGNAL).agg(F.count(F.lit(1)).alias("bars"))
    total = F.sum("bars").over(Window.partitionBy(*g)) if g else F.sum("bars").over(Window.partitionBy())
    out = counts.withColumn("pct", _pct(F.col("bars"), total))
    if not include_empty:
        out = out.where(has_signal())
    return out.select(*g, L.TRADE_SIGNAL, "bars", "pct")


def class_shares(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add ``pct`` to per-class ``bars`` counts: the share of all bars of the group."""
    g = list(group)
    total = F.sum("bars").over(Window.partitionBy(*g)) if g else F.sum("bars").over(Window.partitionBy())
    return counts.withColumn("pct", _pct(F.col("bars"), total)).select(*g, L.TRADE_SIGNAL, "bars", "pct")


def _side_score(rows: DataFrame) -> DataFrame:
    side = F.when(is_buy(), F.lit("buy")).when(is_sell(), F.lit("sell"))
    score = F.when(is_buy(), F.col(L.BUY_SIGNALS)).when(is_sell(), F.col(L.SELL_SIGNALS))
    return rows.withColumn("side", side).withColumn("_score", score).where(F.col("side").isNotNull())


def strength_stats(rows: DataFrame, group: Sequence[str] = (L.SYMBOL,)) -> DataFrame:
    """Bars, mean and maximum score of buy-class and sell-class bars, per group and side."""
    g = list(group)
    return _side_score(rows).groupBy(*g, "side").agg(
        F.count(F.lit(1)).alias("bars"),
        F.avg("_score").alias("mean_score"),
        F.max("_score").alias("max_score"),
    )


def latest_signals(rows: DataFrame, n: int = 3, key: Sequence[str] = (L.SYMBOL,)) -> DataFrame:
    """Per key, its last ``n`` bars with a trade signal; ``position`` 1 is the oldest kept.

    ``rows`` may carry the slice column of the signal pipeline; the latest ``n``
    of each slice are kept first, so the per-key ranking sees at most ``n``
    rows per slice.
    """
    k = list(key)
    sig = rows.where(has_signal())
    if CHUNK in rows.columns:
        w_slice = Window.partitionBy(*k, CHUNK).orderBy(F.col(L.DATETIME).desc())
        sig = sig.withColumn("_r", F.row_number().over(w_slice)).where(F.col("_r") <= n).drop("_r")
    w = Window.partitionBy(*k).orderBy(F.col(L.DATETIME).desc())
    kept = sig.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    kept = kept.withColumn("_k", F.count(F.lit(1)).over(Window.partitionBy(*k)))
    return kept.select(
        *k, L.DATETIME,
        F.date_format(L.DATETIME, "yyyy-MM-dd").alias("signal_date"),
        L.TRADE_SIGNAL, L.SIGNAL_STRENGTH,
        (F.col("_k") - F.col("_r") + 1).cast("int").alias("position"),
    )


def overall_summary(rows: DataFrame) -> DataFrame:
    """Whole-table coverage and buy and sell strength, one row."""
    return rows.agg(
        F.count(F.lit(1)).alias("total_bars"),
        F.count(F.when(has_signal(), 1)).alias("signal_bars"),
        F.count(F.when(is_buy(), 1)).alias("buy_bars"),
        F.avg(F.when(is_buy(), F.col(L.BUY_SIGNALS))).alias("buy_mean"),
        F.max(F.when(is_buy(), F.col(L.BUY_SIGNALS))).alias("buy_max"),
        F.count(F.when(is_sell(), 1)).alias("sell_bars"),
        F.avg(F.when(is_sell(), F.col(L.SELL_SIGNALS))).alias("sell_mean"),
        F.max(F.when(is_sell(), F.col(L.SELL_SIGNALS))).alias("sell_max"),
    ).withColumn("signal_pct", _pct(F.col("signal_bars"), F.col("total_bars"))).select(
        "total_bars", "signal_bars", "signal_pct", "buy_bars", "buy_mean", "buy_max",
        "sell_bars", "sell_mean", "sell_max")


def daily_signal_counts(rows: DataFrame) -> DataFrame:
    """Market breadth: per bar time, symbols and how many are in each trade class."""
    ts = F.col(L.TRADE_SIGNAL)
    return rows.groupBy(L.DATETIME).agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count(F.when(ts == L.BUY, 1)).alias("buys"),
        F.count(F.when(ts == L.STRONG_BUY, 1)).alias("strong_buys"),
        F.count(F.when(ts == L.SELL, 1)).alias("sells"),
        F.count(F.when(ts == L.STRONG_SELL, 1)).alias("strong_sells"),
    )


def latest_row_per_key(rows: DataFrame, columns: Sequence[str], key: Sequence[str] = (L.SYMBOL,)) -> DataFrame:
    """Each key's row with the largest ``datetime`` (an aggregate, combined map-side)."""
    k = list(key)
    vals = [c for c in columns if c not in k]
    return (
        rows.groupBy(*k)
        .agg(F.max_by(F.struct(*[F.col(c) for c in vals]), F.col(L.DATETIME)).alias("_l"))
        .select(*k, *[F.col(f"_l.{c}").alias(c) for c in vals])
    )


def label_counts(rows: DataFrame, label_columns: Sequence[str] = tuple(L.LABEL_COLUMNS_RULE_ORDER)) -> DataFrame:
    """How often each non-empty label of each rule occurs."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("label_column"), F.col(c).alias("label")) for c in label_columns
    ])).alias("_p")
    return (
        rows.select(pairs).select("_p.label_column", "_p.label")
        .where(F.col("label") != F.lit(L.NO_SIGNAL))
        .groupBy("label_column", "label").agg(F.count(F.lit(1)).alias("bars"))
    )


def threshold_sweep(rows: DataFrame, min_scores: Sequence[float] = (2.0, 2.5, 3.0, 3.5, 4.0)) -> DataFrame:
    """Class counts under each minimum score, from the same two scores."""
    ms = F.explode(F.array(*[F.lit(float(m)) for m in min_scores])).alias("min_score")
    per = rows.select(L.BUY_SIGNALS, L.SELL_SIGNALS, ms)
    cls = F.lit(L.NO_SIGNAL)
    for m in min_scores:
        cls = F.when(F.col("min_score") == F.lit(float(m)),
                     trade_class(L.BUY_SIGNALS, L.SELL_SIGNALS, float(m))).otherwise(cls)
    return (
        per.withColumn(L.TRADE_SIGNAL, cls)
        .groupBy("min_score", L.TRADE_SIGNAL).agg(F.count(F.lit(1)).alias("bars"))
    )


def conflicting_scores(rows: DataFrame, min_score: float = L.DEFAULT_MIN_SCORE) -> DataFrame:
    """Bars qualifying as both buy and sell; the class shows the sell side won."""
    m = F.lit(float(min_score))
    return rows.where((F.col(L.BUY_SIGNALS) >= m) & (F.col(L.SELL_SIGNALS) >= m)).select(
        L.SYMBOL, L.DATETIME, L.BUY_SIGNALS, L.SELL_SIGNALS, L.TRADE_SIGNAL)


def score_percentiles(rows: DataFrame, group: Sequence[str] = (L.MARKET,),
                      quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate score quantiles per group and side (zeros included).

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so the cost does not grow with the group's size; with accuracy
    10000 a returned value's rank is within 0.01% of the group size.
    """
    g = list(group)
    sides = F.explode(F.array(
        F.struct(F.lit("buy").alias("side"), F.col(L.BUY_SIGNALS).alias("_v")),
        F.struct(F.lit("sell").alias("side"), F.col(L.SELL_SIGNALS).alias("_v")),
    )).alias("_s")
    q = F.percentile_approx("_v", list(quantiles), accuracy).alias("_q")
    names = ["p" + str(int(round(x * 100))) for x in quantiles]
    return (
        rows.select(*g, sides).select(*g, "_s.side", "_s._v")
        .groupBy(*g, "side").agg(q)
        .select(*g, "side", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )


def distinct_signal_symbols(rows: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate number of distinct symbols with a trade signal, per trade date (HyperLogLog++)."""
    return (
        rows.where(has_signal())
        .groupBy(F.to_date(L.DATETIME).alias("trade_date"))
        .agg(F.approx_count_distinct(L.SYMBOL, rsd).alias("signal_symbols"))
    )


def class_counts_per_day(rows: DataFrame) -> DataFrame:
    """Per trade date and non-empty class, the number of bars."""
    return (
        rows.where(has_signal())
        .groupBy(F.to_date(L.DATETIME).alias("trade_date"), L.TRADE_SIGNAL)
        .agg(F.count(F.lit(1)).alias("bars"))
    )


MIX_LEVELS = {
    "all": (), "month": ("month",), "market": (L.MARKET,), "market_month": (L.MARKET, "month"),
    "symbol": (L.MARKET, L.SYMBOL), "symbol_month": (L.MARKET, L.SYMBOL, "month"),
}


def signal_mix_totals(rows: DataFrame) -> DataFrame:
    """Count and share of each trade class by market, symbol and month, with all subtotals in one table.

    ``level`` names what a row is grouped by, so that the NULL of a subtotal is not taken for a value. Bars are counted at the
    finest level first; the subtotals add up those counts.
    """
    keys = [L.MARKET, L.SYMBOL, "month"]
    counts = rows.groupBy(L.MARKET, L.SYMBOL, F.trunc(L.DATETIME, "month").alias("month"), L.TRADE_SIGNAL).agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupingSets([[*level, L.TRADE_SIGNAL] for level in MIX_LEVELS.values()], *keys, L.TRADE_SIGNAL).agg(
        F.sum("_n").alias("bars"), *[F.grouping(c).alias(f"_no_{c}") for c in keys])
    level = F.coalesce(*[
        F.when(F.concat(*[F.col(f"_no_{c}") for c in keys]) == "".join("0" if c in held else "1" for c in keys), F.lit(name))
        for name, held in MIX_LEVELS.items()])
    group = Window.partitionBy("level", *keys)
    return totals.withColumn("level", level).select(
        "level", *keys, L.TRADE_SIGNAL, "bars", _pct(F.col("bars"), F.sum("bars").over(group)).alias("pct"))
