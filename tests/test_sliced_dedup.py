"""Dedup planned on the slice partitioning gives the same signals as the whole-series path."""

from __future__ import annotations

import pytest

from candela.functions.exprs import CHUNK, is_presliced
from candela.plans.signal_run import analyze_bars, clean_series
from candela.sources.bars import read_bars
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("period", ["1h", "1m"])
def test_sliced_dedup_equals_whole_series(spark, folder, period):
    bars = read_bars(spark, f"{data_root()}/{folder}", period)
    whole = analyze_bars(bars, period, chunk_days=None).drop(CHUNK)
    for days in (1, 7):
        sliced = analyze_bars(bars, period, chunk_days=days).drop(CHUNK)
        assert whole.exceptAll(sliced).isEmpty()
        assert sliced.exceptAll(whole).isEmpty()


def test_sliced_series_is_marked_and_deduplicated(spark):
    bars = read_bars(spark, f"{data_root()}/odd", "1d")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    series = clean_series(bars, "1d", chunk_days=30)
    assert is_presliced(series, 30, n)
    assert not is_presliced(series, 7, n)
    assert series.groupBy("symbol", "datetime").count().where("count > 1").isEmpty()
    assert not is_presliced(clean_series(bars, "1d", chunk_days=None), 30, n)


def test_bars_are_read_and_shuffled_once(spark, sf001):
    """With several slices per symbol, both uses of the bars read one shuffle of one scan."""
    frame = analyze_bars(read_bars(spark, sf001, "1d"), "1d", chunk_days=365)
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan
