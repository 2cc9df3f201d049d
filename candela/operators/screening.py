"""Screens over bars: prices that stand out from their neighbours, and conditions that users write as text."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.operators.series import DEFAULT_CHUNK_DAYS, windowed_over_chunks

# A median absolute deviation times this estimates the standard deviation of normal values.
MAD_SCALE = 1.4826


def _median(values: Column) -> Column:
    """Median of an array of numbers; the mean of the middle two if their number is even."""
    ordered, n = F.array_sort(values), F.size(values)
    low = F.floor((n + 1) / 2).cast("int")
    high = F.floor(n / 2).cast("int") + 1
    return (F.element_at(ordered, low) + F.element_at(ordered, high)) / 2


def price_outliers(series: DataFrame, reach: int = 10, threshold: float = 3.0, *,
                   chunk_days: int = DEFAULT_CHUNK_DAYS["1m"]) -> DataFrame:
    """Bars whose close is far from the median close of the ``reach`` bars before and after them.

    The distance is measured in median absolute deviations, so a lone wrong price hardly changes the
    score of its neighbours. Windows only look back: a bar is judged ``reach`` rows after it. So that a
    symbol's last bars are judged too, ``reach`` rows without a price follow each series.
    """
    prices = series.select(L.SYMBOL, L.DATETIME, "close_price").where("close_price is not null").checkpoint()
    ends = prices.groupBy(L.SYMBOL).agg(F.max(L.DATETIME).alias("_end"))
    after = ends.select(
        L.SYMBOL, F.explode(F.sequence(F.lit(1), F.lit(reach))).alias("_n"), "_end",
    ).select(L.SYMBOL, (F.col("_end") + F.make_dt_interval(secs=F.col("_n").cast("decimal(18,6)"))).alias(L.DATETIME),
             F.lit(None).cast("double").alias("close_price"))

    def compute(df, w):
        return df.select(
            "*", F.lag(F.struct(L.DATETIME, "close_price"), reach).over(w).alias("_bar"),
            F.collect_list("close_price").over(w.rowsBetween(-2 * reach, 0)).alias("_near"))

    rows = windowed_over_chunks(prices.unionByName(after), compute, chunk_days=chunk_days, halo=2 * reach, fill_cols=())
    close = F.col("close_price")
    judged = (
        rows.select(L.SYMBOL, "_bar.*", "_near").where(close.isNotNull())
        .withColumn("typical_close", _median(F.col("_near")))
        .withColumn("_spread", _median(F.transform("_near", lambda x: F.abs(x - F.col("typical_close")))))
        .withColumn("score", F.when(F.col("_spread") == 0, 0.0).otherwise(
            F.try_divide(close - F.col("typical_close"), F.lit(MAD_SCALE) * F.col("_spread"))))
    )
    return judged.where(F.abs("score") > threshold).select(L.SYMBOL, L.DATETIME, "close_price", "typical_close", "score")


# What a condition may contain besides columns, numbers, texts and operators.
_WORDS = {"and", "or", "not", "in", "is", "null", "between", "like", "true", "false"}
_FUNCTIONS = {"abs", "coalesce", "greatest", "least", "round", "sqrt", "length", "upper", "lower", "year", "month", "day", "hour"}


@contextmanager
def _missing_instead_of_errors(spark: SparkSession) -> Iterator[None]:
    """Expressions made here give NULL where a value is undefined, such as a division by zero, and stop no job."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def _fault(rows: DataFrame, condition: str | None) -> str | None:
    """Why a text is no condition on ``rows``, or None."""
    if not condition or not condition.strip():
        return "the condition is empty"
    bare = re.sub(r"'(?:[^'\\]|\\.)*'", " ", condition)
    columns = {c.lower() for c in rows.columns}
    for word, call in re.findall(r"(?<![\w.])([^\W\d]\w*)\s*(\(?)", bare):
        word = word.lower()
        if not (word in _WORDS or (word in _FUNCTIONS if call else word in columns)):
            return f"{word!r} is not an allowed function" if call else f"{word!r} is not a column"
    try:
        kind = rows.select(F.expr(condition)).schema[0].dataType.simpleString()
    except PySparkException as error:
        return (error.getCondition() or str(error)).split("\n")[0]
    return None if kind == "boolean" else f"it gives a value of type {kind}, not true or false"


def check_text_rules(rows: DataFrame, rules: Mapping[str, str]) -> dict[str, str | None]:
    """For each named rule, why its text is no condition on the columns of ``rows``, or None if it is one. Reads no rows."""
    with _missing_instead_of_errors(rows.sparkSession):
        return {name: _fault(rows, text) for name, text in rules.items()}


def matching_rules(rows: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """``rows`` once for each rule that they meet, with its name in ``rule_name``. All rules are tested in one pass.

    ``rules`` holds valid conditions only, see check_text_rules.
    """
    with _missing_instead_of_errors(rows.sparkSession):
        met = rows.select("*", F.array_compact(F.array(*[
            F.when(F.expr(text), F.lit(name)) for name, text in rules.items()], F.lit(None).cast("string"))).alias("_met"))
    return met.select(F.explode("_met").alias("rule_name"), *rows.columns)
