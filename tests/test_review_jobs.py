"""Review jobs: reference SQL run by DuckDB, exact answers for sketches, and small cases made up for the tests."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.operators import patterns, screening
from candela.operators.calibration import rising_fit
from candela.plans import review_jobs, review_sql
from candela.plans.signal_run import clean_series
from candela.sinks.day_summaries import DaySummaries
from candela.sinks.storage import new_run_folder
from candela.sources.bars import read_bars
from tests.conftest import data_root, normalise
from tests.test_against_reference_sql import duck

CASES = {
    "signal_pattern_search": review_sql.SIGNAL_PATTERN_SEARCH,
    "price_error_screen": review_sql.PRICE_ERROR_SCREEN,
    "missing_daily_bars": review_sql.MISSING_DAILY_BARS,
    "bars_outside_listing": review_sql.BARS_OUTSIDE_LISTING,
    "score_calibration": review_sql.SCORE_CALIBRATION,
    "walk_forward_weights": review_sql.WALK_FORWARD_WEIGHTS,
    "signal_mix_totals": review_sql.SIGNAL_MIX_TOTALS,
    "text_rule_screen": review_sql.TEXT_RULE_SCREEN,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    path = f"{data_root()}/{folder}"
    expected = normalise(duck(path).execute(CASES[name]).fetchall())
    got = normalise(getattr(review_jobs, name)(spark, path).collect())
    assert len(got) == len(expected) > 0
    assert got == expected


def test_range_report_is_close_to_the_exact_one(spark, odd_dir):
    exact = defaultdict(list)
    for month, *row in duck(odd_dir).execute(review_sql.EXACT_RANGE_SCORES).fetchall():
        exact[month].append(row)
    found = review_jobs.date_range_score_report(spark, odd_dir).collect()
    assert {r.month for r in found} == set(exact)
    for r in found:
        rows = exact[r.month]
        assert (r.bars, r.signal_bars) == (len(rows), sum(x[1] != "" for x in rows))
        symbols = len({x[0] for x in rows if x[1] != ""})
        assert abs(r.signal_symbols - symbols) <= 0.1 * symbols + 1
        for name, place in (("buy", 2), ("sell", 3)):
            scores = sorted(x[place] for x in rows)
            for label, q in (("p50", 0.5), ("p99", 0.99)):
                value, rank = r[f"{name}_{label}"], math.ceil(q * len(scores))
                assert value in scores
                low, high = scores.index(value) + 1, len(scores) - scores[::-1].index(value)
                assert low - 0.02 * len(scores) <= rank <= high + 0.02 * len(scores)


def test_another_day_leaves_the_other_summaries(spark):
    def bars(day, n):
        return spark.range(n).select(F.lit(datetime(2026, 3, day, 9)).cast("timestamp_ntz").alias(L.DATETIME), F.lit("AAA").alias(L.SYMBOL),
                                     F.lit("").alias(L.TRADE_SIGNAL), F.lit(1.0).alias(L.BUY_SIGNALS), F.lit(0.0).alias(L.SELL_SIGNALS))
    summaries = DaySummaries(spark, f"{new_run_folder(spark, 'summaries')}/days")
    summaries.add(bars(2, 10))
    files = set(spark.read.parquet(summaries.path).select(F.input_file_name()).toPandas().iloc[:, 0])
    summaries.add(bars(3, 5))
    summaries.add(bars(3, 7))
    assert files < set(spark.read.parquet(summaries.path).select(F.input_file_name()).toPandas().iloc[:, 0])
    assert {r.trade_date.day: r.bars for r in summaries.read().collect()} == {2: 10, 3: 7}


def test_patterns_do_not_depend_on_slices(spark, sf001):
    series = clean_series(read_bars(spark, sf001, "1d"), "1d", chunk_days=40)
    short = patterns.find_patterns(series, chunk_days=40)
    assert normalise(short.collect()) == normalise(review_jobs.signal_pattern_search(spark, sf001).collect())


def test_lone_wrong_price_at_the_end_of_a_short_series(spark):
    start = datetime(2026, 1, 5, 9)
    closes = {"AAA": [10.0, 10.1, 10.2, None, 10.1, 10.0, 99.0], "BBB": [5.0] * 6, "CCC": [3.0]}
    rows = [(s, start + timedelta(days=3 * i), c) for s, values in closes.items() for i, c in enumerate(values)]
    series = spark.createDataFrame(rows, "symbol string, datetime timestamp_ntz, close_price double")
    found = screening.price_outliers(series).collect()
    assert [(r.symbol, r.close_price, r.typical_close) for r in found] == [("AAA", 99.0, pytest.approx(10.1))]


def test_rising_fit_has_the_least_error():
    pick = random.Random(2)
    for _ in range(200):
        n = pick.randint(1, 7)
        weights, values = [pick.randint(1, 9) for _ in range(n)], [pick.choice([0, 0.2, 0.5, 0.5, 1]) for _ in range(n)]
        mean = lambda a, b: sum(w * v for w, v in zip(weights[a:b], values[a:b])) / sum(weights[a:b])
        best = [max(min(mean(a, b) for b in range(i + 1, n + 1)) for a in range(i + 1)) for i in range(n)]
        assert rising_fit(weights, values) == pytest.approx(best)


def test_text_rules_are_reported_and_stop_nothing(spark):
    rows = spark.createDataFrame([("AAA", 1.0, 0.0), ("BBB", 8.0, 2.0), (None, None, 1.0)], "symbol string, price double, volume double")
    good = {"ratio": "price / volume > 1e0", "text": "symbol = 'select (1)'", "set": "NOT (symbol IN ('AAA')) AND abs(price) > 3", "number": "price > 'x'"}
    bad = {"empty": " ", "call": "java_method('java.lang.System', 'exit', '1') = ''", "query": "price > (SELECT 1)", "total": "sum(price) > 1",
           "open": "(price > 1", "value": "price", "name": "prize > 1", "none": None}
    faults = screening.check_text_rules(rows, good | bad)
    assert {name for name, fault in faults.items() if fault} == set(bad)
    found = screening.matching_rules(rows, good).collect()
    assert {(r.rule_name, r.symbol) for r in found} == {("ratio", "BBB"), ("set", "BBB")}
    assert screening.matching_rules(rows, {}).count() == 0
