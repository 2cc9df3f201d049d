"""Feed checks read each table once, and split its rows into accepted and rejected ones."""

from __future__ import annotations

import pytest

from candela.operators.quality import bar_quality_profile, rejected_deliveries
from candela.sources.bars import current_deliveries, read_bars
from tests.conftest import data_root


def scans(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("period", ["1d", "1h", "1m"])
def test_accepted_and_rejected_rows_are_the_input(spark, folder, period):
    bars = read_bars(spark, f"{data_root()}/{folder}", period)
    rejected = rejected_deliveries(bars)
    assert scans(rejected) == scans(bars) == 1
    assert current_deliveries(bars).count() + rejected.count() == bars.count()


def test_profile_reads_the_table_once(spark, sf0001):
    assert scans(bar_quality_profile(read_bars(spark, sf0001, "1m"))) == 1
