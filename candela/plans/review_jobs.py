"""Jobs that review bars and signals: patterns, suspicious prices, missing or misplaced bars, calibration, totals, text rules.

Each takes the folder holding the Parquet tables; those that store results write
to ``warehouse``, or else to a fresh folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.operators import calibration, outcomes, patterns, reports, screening, trading_days
from candela.plans.signal_run import analyze_bars, clean_series
from candela.sinks.day_summaries import DAY, DaySummaries
from candela.sinks.storage import new_run_folder
from candela.sources.bars import INSTRUMENTS_SCHEMA, WEIGHT_SETS_SCHEMA, bar_series, read_bars, read_table

# Example conditions; the last three are mistakes that a screen has to report.
EXAMPLE_RULES = {
    "pullback": "close_price < ma20 * 0.95 AND rsi_14 < 35",
    "breakout": f"BB_Signal = '{L.BB_ABOVE_UPPER}' AND Volume_Anomaly = '{L.VOLUME_SPIKE}'",
    "turn": f"rsi_14 < 40 AND (MACD_Cross = '{L.MACD_GOLDEN_CROSS}' OR KD_Signal = '{L.KD_CROSS_UP}')",
    "typo": "clsoe_price > ma20",
    "unclosed": "(rsi_14 < 30",
    "no_condition": "close_price + ma20",
}


def signal_pattern_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a divergence on daily bars was confirmed by a cross, and by a break of the 20-bar average after it."""
    return patterns.find_patterns(clean_series(read_bars(spark, data_dir, "1d"), "1d"))


def price_error_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute bars whose close stands out from the ten bars before and after it."""
    return screening.price_outliers(bar_series(read_bars(spark, data_dir, "1m"), ["close_price"]))


def missing_daily_bars(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stretches of trading days that single symbols lack; each market's calendar is stored as ``trading_days``."""
    days = bar_series(read_bars(spark, data_dir, "1d"), [L.MARKET]).checkpoint()
    path = f"{warehouse or new_run_folder(spark, 'calendar')}/trading_days"
    trading_days.trading_days(days).write.mode("overwrite").parquet(path)
    return trading_days.missing_stretches(days, spark.read.parquet(path))


def bars_outside_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars dated outside every listing period of their instrument."""
    return trading_days.outside_listing(bar_series(read_bars(spark, data_dir, "1d"), [L.MARKET]),
                                        read_table(spark, data_dir, "instruments", INSTRUMENTS_SCHEMA))


def score_calibration(spark: SparkSession, data_dir: str, horizon: int = 5) -> DataFrame:
    """How likely a rise is at each buy score, and a fall at each sell score, over the next ``horizon`` daily bars."""
    series = clean_series(read_bars(spark, data_dir, "1d"), "1d")
    return calibration.calibrated_scores(outcomes.forward_returns(series, (horizon,), columns=[L.BUY_SIGNALS, L.SELL_SIGNALS]))


def walk_forward_weights(spark: SparkSession, data_dir: str, horizon: int = 5) -> DataFrame:
    """For each year the weight set that had done best before it, and how every set then did."""
    bars = read_bars(spark, data_dir, "1d")
    labels = sorted({column for column, _, _ in L.BUY_RULES + L.SELL_RULES})
    returns = outcomes.forward_returns(clean_series(bars, "1d"), (horizon,), columns=labels)
    years = bars.where(F.col(L.DATETIME).isNotNull()).select(F.year(L.DATETIME).alias("year")).distinct()
    return calibration.yearly_choice_of_weights(returns, years, read_table(spark, data_dir, "weight_sets", WEIGHT_SETS_SCHEMA))


def date_range_score_report(spark: SparkSession, data_dir: str, months: int = 3, warehouse: str | None = None) -> DataFrame:
    """Score report of each month together with the months before it, from stored summaries of trading days."""
    summaries = DaySummaries(spark, f"{warehouse or new_run_folder(spark, 'summaries')}/day_summaries")
    summaries.add(analyze_bars(read_bars(spark, data_dir, "1m"), "1m"))
    month = summaries.read().select(F.trunc(DAY, "month").alias("month")).distinct()
    return summaries.report(month.select("month", F.add_months("month", 1 - months).alias("first_day"), F.last_day("month").alias("last_day")))


def signal_mix_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade-class mix of daily bars by market, symbol and month, with all subtotals."""
    return reports.signal_mix_totals(analyze_bars(read_bars(spark, data_dir, "1d"), "1d", columns=[L.MARKET] + L.RULE_INPUT_COLUMNS))


def text_rule_screen(spark: SparkSession, data_dir: str, rules: Mapping[str, str] = EXAMPLE_RULES, warehouse: str | None = None) -> DataFrame:
    """How many daily bars meet each condition that a user wrote as text; bad conditions are reported and stop nothing.

    Stores the bars that meet each valid rule as ``rule_matches``, and the invalid rules with a reason as ``rejected_rules``.
    """
    root = warehouse or new_run_folder(spark, "rules")
    frame = analyze_bars(read_bars(spark, data_dir, "1d"), "1d", columns=L.BAR_COLUMNS)
    frame = frame.select(*L.BAR_COLUMNS, *[c for c in L.STORED_COLUMNS if c not in L.BAR_COLUMNS])
    faults = screening.check_text_rules(frame, rules)
    rejected = [(name, rules[name], fault) for name, fault in faults.items() if fault]
    spark.createDataFrame(rejected, "rule_name string, condition string, reason string").write.mode("overwrite").parquet(f"{root}/rejected_rules")
    valid = {name: rules[name] for name, fault in faults.items() if not fault}
    screening.matching_rules(frame, valid).write.mode("overwrite").parquet(f"{root}/rule_matches")
    found = spark.read.parquet(f"{root}/rule_matches").groupBy("rule_name").agg(
        F.count(F.lit(1)).alias("bars"), F.countDistinct(L.SYMBOL).alias("symbols"), F.max(L.DATETIME).alias("last_match"))
    listed = spark.createDataFrame([(name, not fault) for name, fault in faults.items()], "rule_name string, valid boolean")
    return listed.join(found, "rule_name", "left").select(
        "rule_name", "valid", *[F.when(F.col("valid"), F.coalesce(c, F.lit(0).cast("long"))).alias(c) for c in ("bars", "symbols")], "last_match")
