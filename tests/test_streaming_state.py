"""Streams over bars in order and late bars end where a batch job ends. The bars are minute bars of the test tables, landed in portions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.plans import outcome_sql
from candela.plans.signal_run import analyze_bars, stored_rows
from candela.sinks.storage import new_run_folder
from candela.sources.bars import read_bars
from candela.streaming import refresh
from tests.conftest import normalise
from tests.test_against_reference_sql import duck


def land(bars, landing, order, portions):
    """Files of bars by the given time column, oldest first."""
    cuts = bars.select(F.unix_micros(F.col(order).cast("timestamp")).alias("t")).approxQuantile("t", [i / portions for i in range(1, portions)], 0.001)
    at = F.unix_micros(F.col(order).cast("timestamp"))
    part = sum((at > F.lit(cut)).cast("int") for cut in cuts)
    for n in range(portions):
        yield lambda n=n: bars.where(part == n).coalesce(1).write.mode("append").parquet(landing)


@pytest.mark.parametrize("order", [L.DATETIME, L.INGESTED_AT])
def test_signals_and_fills_equal_a_batch_run(spark, sf0001, order):
    scratch = new_run_folder(spark, "state")
    root = f"{scratch}/tables"
    bars = read_bars(spark, sf0001, "1m").where(F.col(L.DATETIME).isNotNull()).dropDuplicates([L.SYMBOL, L.DATETIME]).checkpoint()
    for write in land(bars, f"{scratch}/landing", order, 4):
        write()
        refresh.start_refresh(spark, f"{scratch}/landing", root, f"{scratch}/checkpoint", latest=False, counts=False, fills=True).awaitTermination()
    late = spark.read.parquet(f"{scratch}/checkpoint/staged/*/since").where("_late").count()
    assert (late == 0) == (order == L.DATETIME)
    assert normalise(refresh.signal_table(spark, root).select(*L.STORED_COLUMNS).collect()) == normalise(stored_rows(analyze_bars(bars, "1m")).collect())
    bars.write.parquet(f"{scratch}/all")
    con = duck(sf0001)
    con.execute(f"CREATE OR REPLACE VIEW bars_1m AS SELECT * FROM read_parquet('{scratch.removeprefix('file:')}/all/*.parquet')")
    assert normalise(refresh.filled_signals(spark, root).collect()) == normalise(con.execute(outcome_sql.SIGNAL_FILLS).fetchall())
