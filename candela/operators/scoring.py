"""Weighted buy and sell scores, trade classes and strength text.

Scores are doubles built by adding rule weights in a fixed order, starting from
0.0. The order matters: ``1.4 + 0.7 + 0.9`` is ``2.9999999999999996``, which is
below a threshold of 3. So the sum is a left fold of ``when`` expressions in
rule order, never an aggregate whose order Spark may choose.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.functions.exprs import strength_text


@dataclass(frozen=True)
class ExtraRule:
    """A user rule appended to one side's sum: ``weight`` when ``column == label``."""

    side: str  # 'buy' or 'sell'
    column: str
    label: str
    weight: float


def score(rules: Sequence[tuple[str, str, str]], weight_of, extra: Iterable[ExtraRule] = (),
          side: str = "buy") -> Column:
    """Left fold, in rule order, of the weight of each rule whose label is present."""
    acc = F.lit(0.0)
    for column, label, key in rules:
        acc = acc + F.when(F.col(column) == F.lit(label), weight_of(key)).otherwise(F.lit(0.0))
    for r in extra:
        if r.side == side:
            acc = acc + F.when(F.col(r.column) == F.lit(r.label), F.lit(float(r.weight))).otherwise(F.lit(0.0))
    return acc


def literal_weights(weights: Mapping[str, float]):
    """Weight lookup for a fixed mapping; a key missing from it weighs 0.0."""
    return lambda key: F.lit(float(weights.get(key, 0.0)))


def trade_class(buy: str | Column, sell: str | Column, min_score: float = L.DEFAULT_MIN_SCORE) -> Column:
    """Trade class, first match: strong sell, sell, strong buy, buy, else ''.

    Sells are tested first, so a plain sell beats even a strong buy; the two
    scores are never netted.
    """
    b = F.col(buy) if isinstance(buy, str) else buy
    s = F.col(sell) if isinstance(sell, str) else sell
    m = float(min_score)
    return (
        F.when(s >= F.lit(m + 1), F.lit(L.STRONG_SELL))
        .when(s >= F.lit(m), F.lit(L.SELL))
        .when(b >= F.lit(m + 1), F.lit(L.STRONG_BUY))
        .when(b >= F.lit(m), F.lit(L.BUY))
        .otherwise(F.lit(L.NO_SIGNAL))
    )


def add_scores(df: DataFrame, weights: Mapping[str, float] | None = None,
               min_score: float = L.DEFAULT_MIN_SCORE, extra: Sequence[ExtraRule] = ()) -> DataFrame:
    """Add ``Buy_Signals``, ``Sell_Signals``, ``Trade_Signal`` and ``Signal_Strength``."""
    w = literal_weights(weights if weights is not None else L.DEFAULT_WEIGHTS)
    df = df.withColumns({
        L.BUY_SIGNALS: score(L.BUY_RULES, w, extra, "buy"),
        L.SELL_SIGNALS: score(L.SELL_RULES, w, extra, "sell"),
    })
    df = df.withColumn(L.TRADE_SIGNAL, trade_class(L.BUY_SIGNALS, L.SELL_SIGNALS, min_score))
    return df.withColumn(L.SIGNAL_STRENGTH, strength_text(L.TRADE_SIGNAL, L.BUY_SIGNALS, L.SELL_SIGNALS))


def current_weight_sets(weight_sets: DataFrame) -> DataFrame:
    """The current weight of each ``(weight_set, weight_key)``: its latest revision."""
    return (
        weight_sets.groupBy("weight_set", "weight_key")
        .agg(F.max_by("weight", "updated_at").alias("weight"))
    )


# Weight sets are configuration: a handful of named sets of 13 weights. They
# are read to the driver in bounded batches and compiled into literal
# expressions, so scoring stays a projection over the bars.
WEIGHT_SET_BATCH = 256


def weight_set_batches(weight_sets: DataFrame) -> list[dict[str, dict[str, float]]]:
    """Current weights grouped per set, in batches of at most ``WEIGHT_SET_BATCH`` sets."""
    current = current_weight_sets(weight_sets)
    names = [r["weight_set"] for r in current.select("weight_set").distinct().orderBy("weight_set").collect()]
    batches = []
    for i in range(0, len(names), WEIGHT_SET_BATCH):
        chunk = names[i:i + WEIGHT_SET_BATCH]
        rows = current.where(F.col("weight_set").isin(chunk)).collect()
        sets: dict[str, dict[str, float]] = {n: {} for n in chunk}
        for r in rows:
            # A NULL weight counts like a missing key: 0.0.
            sets[r["weight_set"]][r["weight_key"]] = float(r["weight"]) if r["weight"] is not None else 0.0
        batches.append(sets)
    return batches


def score_under_weight_sets(labelled: DataFrame, weight_sets: DataFrame,
                            min_score: float = L.DEFAULT_MIN_SCORE,
                            keep: Sequence[str] = (L.SYMBOL, L.DATETIME)) -> DataFrame:
    """One row per (weight set, labelled row) with that set's scores, class and strength.

    Each row is expanded into one struct per weight set inside a single
    projection (``explode`` of an array of per-set scores); no join is needed.
    """
    out = None
    for sets in weight_set_batches(weight_sets):
        per_set = []
        for name, weights in sets.items():
            lw = literal_weights(weights)
            per_set.append(F.struct(
                F.lit(name).alias("weight_set"),
                score(L.BUY_RULES, lw, (), "buy").alias(L.BUY_SIGNALS),
                score(L.SELL_RULES, lw, (), "sell").alias(L.SELL_SIGNALS),
            ))
        part = (
            labelled.select(*keep, F.explode(F.array(*per_set)).alias("_s"))
            .select("_s.weight_set", *keep, f"_s.{L.BUY_SIGNALS}", f"_s.{L.SELL_SIGNALS}")
            .withColumn(L.TRADE_SIGNAL, trade_class(L.BUY_SIGNALS, L.SELL_SIGNALS, min_score))
            .withColumn(L.SIGNAL_STRENGTH, strength_text(L.TRADE_SIGNAL, L.BUY_SIGNALS, L.SELL_SIGNALS))
        )
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("weight_sets holds no weight set")
    return out


def class_counts_under_weight_sets(labelled: DataFrame, weight_sets: DataFrame,
                                   min_score: float = L.DEFAULT_MIN_SCORE) -> DataFrame:
    """Per (weight set, trade class): how many labelled rows take that class.

    A row's scores depend only on its rule labels, so rows are first counted
    per distinct combination of the scored label columns (one map-side
    combined aggregate over the data); only those combinations, a set bounded
    by the rule vocabularies and not by the row count, are scored under every
    weight set. Counts equal scoring each row under each set.
    """
    rule_columns = sorted({column for column, _, _ in L.BUY_RULES + L.SELL_RULES})
    combos = labelled.groupBy(*rule_columns).agg(F.count(F.lit(1)).alias("_rows"))
    scored = score_under_weight_sets(combos, weight_sets, min_score, keep=("_rows",))
    return scored.groupBy("weight_set", L.TRADE_SIGNAL).agg(F.sum("_rows").alias("bars"))

