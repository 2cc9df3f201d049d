"""Class counts per weight set equal counting every row scored under every set."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.operators import reports
from candela.plans import analysis_jobs
from tests.conftest import data_root, normalise


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_comparison_equals_row_by_row_scoring(spark, folder):
    path = f"{data_root()}/{folder}"
    got = analysis_jobs.weight_set_comparison(spark, path)
    assert got.columns == ["weight_set", L.TRADE_SIGNAL, "bars", "pct"]
    every_row = analysis_jobs.custom_weight_scoring(spark, path)
    expected = reports.signal_distribution(every_row, group=("weight_set",), include_empty=True)
    assert normalise(got.collect()) == normalise(expected.collect())


def test_shares_of_each_set_add_up(spark):
    got = analysis_jobs.weight_set_comparison(spark, f"{data_root()}/sf0.01")
    totals = got.groupBy("weight_set").agg(F.sum("pct").alias("p")).collect()
    assert totals and all(abs(r["p"] - 100.0) < 1e-9 for r in totals)
