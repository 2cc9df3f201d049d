"""How well scores foretell what follows: calibrated probabilities, and weight sets tested on later years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.operators.outcomes import FORWARD_RETURN, OUTCOME_TIME, SIGNAL_TIME
from candela.operators.reports import has_signal, is_sell
from candela.operators.scoring import score_under_weight_sets, weight_set_batches


def rising_fit(weights: Sequence[float], values: Sequence[float]) -> list[float]:
    """The never falling sequence with the smallest weighted squared distance to ``values``.

    Neighbours that fall are pooled into their weighted mean until none is left.
    """
    pools: list[tuple[float, float, int]] = []
    for weight, value in zip(weights, values, strict=True):
        total, size, n = weight * value, weight, 1
        while pools and pools[-1][0] * size >= total * pools[-1][1]:
            before = pools.pop()
            total, size, n = total + before[0], size + before[1], n + before[2]
        pools.append((total, size, n))
    return [total / size for total, size, n in pools for _ in range(n)]


def score_histogram(returns: DataFrame) -> DataFrame:
    """Per side and score, rounded to one decimal: bars, and how many of them were followed by a rise (buy) or a fall (sell)."""
    gain = F.col(FORWARD_RETURN)
    sides = F.explode(F.array(
        F.struct(F.lit("buy").alias("side"), F.round(L.BUY_SIGNALS, 1).alias("score"), (gain > 0).cast("long").alias("hit")),
        F.struct(F.lit("sell").alias("side"), F.round(L.SELL_SIGNALS, 1).alias("score"), (gain < 0).cast("long").alias("hit"))))
    return returns.select(sides.alias("_s")).groupBy("_s.side", "_s.score").agg(
        F.count(F.lit(1)).alias("bars"), F.sum("_s.hit").alias("hits"))


def calibrated_scores(returns: DataFrame) -> DataFrame:
    """``score_histogram`` with the share of hits and a probability that never falls as the score grows.

    The fit works on the histogram, which has a row for each sum that the rules' weights can make, however many bars there are.
    """
    rows = []
    histogram = score_histogram(returns).orderBy("side", "score").collect()
    for side in sorted({r["side"] for r in histogram}):
        mine = [r for r in histogram if r["side"] == side]
        shares = [r["hits"] / r["bars"] for r in mine]
        rows += [(side, r["score"], r["bars"], r["hits"], share, fitted)
                 for r, share, fitted in zip(mine, shares, rising_fit([r["bars"] for r in mine], shares), strict=True)]
    return returns.sparkSession.createDataFrame(
        rows, "side string, score double, bars bigint, hits bigint, hit_share double, probability double")


def yearly_choice_of_weights(returns: DataFrame, years: DataFrame, weight_sets: DataFrame, tie: float = 1e-9) -> DataFrame:
    """For each year, how every weight set did before it and in it, and which one its past would have chosen.

    ``returns`` are labelled bars with the return that followed them. A sell signal gains when the price
    falls. Only returns that were complete before a year count as its past. Gains are summed per weight set and
    pair of years first; all later steps work on these sums.
    """
    scored = score_under_weight_sets(returns, weight_sets, keep=(FORWARD_RETURN, SIGNAL_TIME, OUTCOME_TIME)).where(has_signal())
    gain = F.when(is_sell(), -F.col(FORWARD_RETURN)).otherwise(F.col(FORWARD_RETURN))
    sums = scored.groupBy("weight_set", F.year(SIGNAL_TIME).alias("_from"), F.year(OUTCOME_TIME).alias("_to")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(gain).alias("_gain")).checkpoint()
    names = [F.lit(name) for sets in weight_set_batches(weight_sets) for name in sets]
    grid = years.select("year", F.explode(F.array(*names)).alias("weight_set"))

    def total(when, c):
        return F.sum(F.when(when, F.col(c)))

    past, now = F.col("_to") < F.col("year"), F.col("_from") == F.col("year")
    table = grid.join(sums, "weight_set", "left").groupBy("year", "weight_set").agg(
        F.coalesce(total(past, "_n"), F.lit(0)).alias("past_signals"), (total(past, "_gain") / total(past, "_n")).alias("past_gain"),
        F.coalesce(total(now, "_n"), F.lit(0)).alias("signals"), (total(now, "_gain") / total(now, "_n")).alias("mean_gain"))
    year = Window.partitionBy("year")
    table = table.withColumn("_top", F.max("past_gain").over(year))
    best = F.min(F.when(F.col("past_gain") >= F.col("_top") - tie, F.col("weight_set"))).over(year)
    return table.select("year", "weight_set", "past_signals", "past_gain", F.coalesce(F.col("weight_set") == best, F.lit(False)).alias("chosen"),
                        "signals", "mean_gain")
