"""What became of signals: returns after each label, fitted weights, trades, daily confirmation.

All of these look from one bar to another bar of the same series. They reuse the
sliced windows of ``series``, so a long series is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.operators.reports import is_buy, is_sell
from candela.operators.rules import DEFAULT_PARAMS, RuleParams, add_labels
from candela.operators.scoring import add_scores
from candela.operators.series import DEFAULT_CHUNK_DAYS, filled_name, windowed_over_chunks

OUTCOME_LABELS = [*L.LABEL_COLUMNS_RULE_ORDER, L.TRADE_SIGNAL]
FORWARD_RETURN = "forward_return"
SIGNAL_TIME, OUTCOME_TIME = "signal_time", "outcome_time"


def forward_returns(series: DataFrame, horizons: Sequence[int] = (1, 5, 20), *,
                    columns: Sequence[str] = OUTCOME_LABELS, params: RuleParams = DEFAULT_PARAMS,
                    chunk_days: int = DEFAULT_CHUNK_DAYS["1d"]) -> DataFrame:
    """One row per series row and horizon: the return after ``horizon`` bars, both bars' times and the first one's ``columns``.

    ``columns`` are labels, scores or classes, by default its labels and its class.
    The later bar looks back at the labels and the close of the earlier one, so
    rules and returns share one windowed pass. Pairs with a missing, zero or
    negative close have no return and no row.
    """
    def compute(df, w):
        scored = add_scores(add_labels(df, w, params))
        signal = F.struct("close_price", F.col(L.DATETIME).alias(SIGNAL_TIME), *columns)
        return scored.select("*", *[F.lag(signal, h).over(w).alias(f"_before_{h}") for h in horizons])

    # The labels of the earliest bar looked back at need their own look-back.
    rows = windowed_over_chunks(series, compute, chunk_days=chunk_days,
                                halo=max(horizons) + params.lookback_rows)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"_before_{h}").alias("signal")) for h in horizons]))
    return (
        rows.select(F.col("close_price").alias("_later"), F.col(L.DATETIME).alias(OUTCOME_TIME), pairs.alias("_pair"))
        .select("_later", OUTCOME_TIME, "_pair.horizon", "_pair.signal.*")
        .where((F.col("close_price") > 0) & (F.col("_later") > 0))
        .select("horizon", SIGNAL_TIME, OUTCOME_TIME, *columns, (F.col("_later") / F.col("close_price") - 1).alias(FORWARD_RETURN))
    )


def returns_by_label(returns: DataFrame) -> DataFrame:
    """Per label column, label and horizon: number, mean and share above 0 of the forward returns."""
    each = F.explode(F.array(*[
        F.struct(F.lit(c).alias("label_column"), F.col(c).alias("label")) for c in OUTCOME_LABELS]))
    gain = F.col(FORWARD_RETURN)
    return (
        returns.select("horizon", FORWARD_RETURN, each.alias("_l"))
        .groupBy("_l.label_column", "_l.label", "horizon")
        .agg(F.count(gain).alias("bars"), F.avg(gain).alias("mean_return"),
             F.avg(F.when(gain > 0, 1.0).otherwise(0.0)).alias("up_share"))
    )


def rule_direction(key: str) -> Column:
    """1 where a buy rule of the weight key applies, -1 where a sell rule does, else 0."""
    def applies(rules):
        cond = F.lit(False)
        for column, label, k in rules:
            if k == key:
                cond = cond | (F.col(column) == F.lit(label))
        return cond
    return F.when(applies(L.BUY_RULES), 1).when(applies(L.SELL_RULES), -1).otherwise(0).cast("long")


def fitted_weights(returns: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Ridge regression of the forward return on the rule directions: one row per weight key.

    Minimises the squared errors plus ``penalty`` times the squared coefficients;
    the intercept is not penalised. Rows are first summed per combination of
    directions, then into the sums of the normal equations: one row, whatever the
    size of the data, reaches the driver. Without any return all coefficients are 0.
    """
    keys = list(L.DEFAULT_WEIGHTS)
    x = [f"_x{i}" for i in range(len(keys))]
    combos = (
        returns.select(FORWARD_RETURN, *[rule_direction(k).alias(c) for k, c in zip(keys, x)])
        .groupBy(*x).agg(F.count(F.lit(1)).alias("_n"), F.sum(FORWARD_RETURN).alias("_y"))
        .withColumn("_one", F.lit(1).cast("long"))
    )
    terms = ["_one", *x]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    sums = combos.agg(
        *[F.sum(F.col("_n") * F.col(terms[i]) * F.col(terms[j])).alias(f"a{i}_{j}") for i, j in pairs],
        *[F.sum(F.col("_y") * F.col(t)).alias(f"b{i}") for i, t in enumerate(terms)],
    ).first()
    a = np.zeros((len(terms), len(terms)))
    for i, j in pairs:
        a[i, j] = a[j, i] = sums[f"a{i}_{j}"] or 0
    b = np.array([sums[f"b{i}"] or 0.0 for i in range(len(terms))])
    bars = np.diag(a)[1:].astype(int)
    if a[0, 0] == 0:
        a[0, 0] = 1.0
    solution = np.linalg.solve(a + penalty * np.diag([0.0] + [1.0] * len(keys)), b)[1:]
    rows = [(k, int(n), float(c) if n else 0.0) for k, n, c in zip(keys, bars, solution)]
    return returns.sparkSession.createDataFrame(rows, "weight_key string, bars bigint, coefficient double")


def _with_last_open(rows: DataFrame, carried: Sequence[str], chunk_days: int) -> DataFrame:
    """Add each row's last tradable bar (``slot``), that of the row before it, and ``held_<c>``, the last value of ``c`` before the row."""
    opened = F.when(F.col("open_price") > 0, F.col(L.DATETIME))
    return windowed_over_chunks(
        rows.withColumn("opened_at", opened).checkpoint(),
        lambda df, w: df.withColumns({
            "slot": F.col(filled_name("opened_at")), "previous_slot": F.lag(filled_name("opened_at")).over(w),
            **{f"held_{c}": F.lag(filled_name(c)).over(w) for c in carried}}),
        chunk_days=chunk_days, halo=1, fill_cols=(*carried, "opened_at"))


def _at_next_open(orders: DataFrame, marked: DataFrame) -> DataFrame:
    """``orders``, rows of ``marked``, with time and price of the next tradable bar, NULL while there is none.

    The next tradable bar after an order is the one whose predecessor among tradable bars is the
    order's last tradable bar: an equality, not a range.
    """
    tradable = marked.where(F.col("opened_at").isNotNull()).select(
        F.col(L.SYMBOL).alias("_symbol"), F.col("previous_slot").alias("_next_to"),
        F.col(L.DATETIME).alias("at"), F.col("open_price").alias("price"))
    return orders.join(tradable, (F.col(L.SYMBOL) == F.col("_symbol")) & F.col("slot").eqNullSafe(F.col("_next_to")), "left")


def signal_fills(signals: DataFrame, chunk_days: int = DEFAULT_CHUNK_DAYS["1m"]) -> DataFrame:
    """Each trade signal with the next bar that has an opening price above 0, where it would be carried out.

    ``signals`` has symbol, datetime, open_price and the trade class of every bar. The series is
    walked backwards in time, so each tradable bar is carried to the signals before it.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    opened = F.when(F.col("open_price") > 0, F.struct(F.col(L.DATETIME).alias("at"), F.col("open_price").alias("price")))
    rows = signals.select(L.SYMBOL, L.DATETIME, L.TRADE_SIGNAL, opened.alias("opened"), (epoch + (epoch - F.col(L.DATETIME))).alias("backwards"))
    marked = windowed_over_chunks(
        rows, lambda df, w: df.withColumn("fill", F.lag(filled_name("opened")).over(w)),
        chunk_days=chunk_days, order="backwards", halo=1, fill_cols=("opened",))
    return marked.where(F.col(L.TRADE_SIGNAL) != F.lit(L.NO_SIGNAL)).select(
        L.SYMBOL, L.DATETIME, L.TRADE_SIGNAL, F.col("fill.at").alias("fill_at"), F.col("fill.price").alias("fill_price"))


def signal_trades(signals: DataFrame, chunk_days: int = DEFAULT_CHUNK_DAYS["1d"]) -> DataFrame:
    """The trades of someone who buys on buy signals and sells on sell signals, one position at a time.

    ``signals`` has symbol, datetime, open_price and the trade class of every bar.
    A signal counts where it turns the side of the one before it; a leading sell
    does not. It is carried out at the next bar with an opening price above 0.
    An open position has NULLs for its sale; a buy not carried out yet has no row.
    """
    rows = signals.select(
        L.SYMBOL, L.DATETIME, "open_price",
        F.when(is_buy(), "buy").when(is_sell(), "sell").alias("side"),
    )
    marked = _with_last_open(rows, ("side",), chunk_days)
    turns = marked.where(F.col("side") != F.coalesce("held_side", F.lit("sell")))
    orders = _at_next_open(turns, marked).select(L.SYMBOL, L.DATETIME, "side", "at", "price").checkpoint()

    # Orders alternate, so a sale closes the purchase just before it.
    order = F.struct(L.DATETIME, "side", "at", "price")
    paired = windowed_over_chunks(
        orders, lambda df, w: df.withColumn("buy", F.lag(order).over(w)),
        chunk_days=chunk_days, halo=1, fill_cols=())
    closed = paired.where(F.col("side") == "sell").select(L.SYMBOL, "buy", order.alias("sell"))
    last = orders.groupBy(L.SYMBOL).agg(F.max_by(order, L.DATETIME).alias("buy")).where(F.col("buy.side") == "buy")
    trades = closed.unionByName(last, allowMissingColumns=True)
    return trades.where(F.col("buy.at").isNotNull()).select(
        L.SYMBOL,
        F.col("buy.datetime").alias("buy_signal_at"), F.col("buy.at").alias("entry_at"),
        F.col("buy.price").alias("entry_price"),
        F.col("sell.datetime").alias("sell_signal_at"), F.col("sell.at").alias("exit_at"),
        F.col("sell.price").alias("exit_price"),
        (F.col("sell.price") / F.col("buy.price") - 1).alias("trade_return"),
    )


def portfolio_equity(series: DataFrame, trades: DataFrame, chunk_days: int = DEFAULT_CHUNK_DAYS["1d"]) -> DataFrame:
    """What the trades earned as one portfolio that spreads its capital evenly over all open trades anew at each bar time.

    ``series`` has symbol, datetime and close_price; ``trades`` come from signal_trades. A trade is valued at the close, at its
    exit price on its last row, and as before where there is no close above 0. An open trade is carried forward to the rows
    after its entry, so trades and rows meet by equality. Only one row per bar time is left for the running product.
    """
    columns = ["entry_at", "entry_price", "exit_at", "exit_price"]
    entries = trades.groupBy(L.SYMBOL, F.col("entry_at").alias(L.DATETIME)).agg(
        F.array_sort(F.collect_list(F.struct("buy_signal_at", *columns))).alias("entered"))
    rows = series.select(L.SYMBOL, L.DATETIME, "close_price").join(entries, [L.SYMBOL, L.DATETIME], "left").select(
        L.SYMBOL, L.DATETIME, "close_price", "entered", F.try_element_at("entered", F.lit(-1)).alias("trade"),
        F.when(F.col("close_price") > 0, F.struct(L.DATETIME, "close_price")).alias("priced")).checkpoint()
    held = windowed_over_chunks(rows, lambda df, w: df.withColumns({
        "held": F.lag(filled_name("trade")).over(w), "last_price": F.lag(filled_name("priced")).over(w),
    }), chunk_days=chunk_days, halo=1, fill_cols=("trade", "priced"))

    def gain(trade: Column, before: Column) -> Column:
        value = F.when(trade["exit_at"] == F.col(L.DATETIME), trade["exit_price"]).when(F.col("close_price") > 0, F.col("close_price"))
        return F.coalesce(value, before) / before - 1

    trade, last = F.col("held"), F.col("last_price")
    before = F.when(last[L.DATETIME] >= trade["entry_at"], last["close_price"]).otherwise(trade["entry_price"])
    still_open = trade.isNotNull() & (trade["exit_at"].isNull() | (trade["exit_at"] >= F.col(L.DATETIME)))
    gains = F.concat(
        F.when(still_open, F.array(gain(trade, before))).otherwise(F.array().cast("array<double>")),
        F.coalesce(F.transform("entered", lambda t: gain(t, t["entry_price"])), F.array().cast("array<double>")))
    total = F.aggregate("_gains", F.lit(0.0), lambda a, b: a + b)
    days = held.withColumn("_gains", gains).groupBy(L.DATETIME).agg(
        F.sum(F.size("_gains")).cast("long").alias("open_trades"), F.sum(total).alias("_total"))
    so_far = Window.orderBy(L.DATETIME).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("day_return", F.coalesce(F.try_divide("_total", "open_trades"), F.lit(0.0)))
    days = days.withColumn("equity", F.product(1 + F.col("day_return")).over(so_far))
    return days.select(L.DATETIME, "open_trades", "day_return", "equity",
                       (1 - F.col("equity") / F.greatest(F.max("equity").over(so_far), F.lit(1.0))).alias("drawdown"))


def confirmed_by_daily_trend(signals: DataFrame, daily: DataFrame,
                             chunk_days: int = DEFAULT_CHUNK_DAYS["1h"]) -> DataFrame:
    """Each trade signal with its symbol's last finished daily bar, and whether that bar's trend agrees.

    A daily bar is finished once its calendar day is over. Both inputs form one
    series per symbol, in which daily bars stand at the end of their day and are
    carried forward to the signals after them.
    """
    day_end = F.to_date(L.DATETIME).cast("timestamp_ntz") + F.expr("INTERVAL '23:59:59.999999' HOUR TO SECOND")
    bar = F.struct(L.DATETIME, L.TREND, L.TRADE_SIGNAL)
    finished = (
        daily.select(L.SYMBOL, day_end.alias("at"), bar.alias("bar"))
        .groupBy(L.SYMBOL, "at").agg(F.max("bar").alias("bar"))
    )
    wanted = signals.where(F.col(L.TRADE_SIGNAL) != F.lit(L.NO_SIGNAL)).select(
        L.SYMBOL, F.col(L.DATETIME).alias("at"), L.TRADE_SIGNAL)
    both = wanted.unionByName(finished, allowMissingColumns=True).checkpoint()
    carried = windowed_over_chunks(both, lambda df, w: df, chunk_days=chunk_days, order="at", halo=1,
                                   fill_cols=("bar",))
    last = F.col(filled_name("bar"))
    trend = last[L.TREND]
    agrees = (is_buy() & (trend == F.lit(L.TREND_BULLISH))) | (is_sell() & (trend == F.lit(L.TREND_BEARISH)))
    return carried.where(F.col(L.TRADE_SIGNAL).isNotNull()).select(
        L.SYMBOL, F.col("at").alias(L.DATETIME), L.TRADE_SIGNAL,
        last[L.DATETIME].alias("daily_datetime"), trend.alias("daily_trend"),
        last[L.TRADE_SIGNAL].alias("daily_signal"),
        F.when(last.isNotNull(), agrees).alias("agrees"),
    )
