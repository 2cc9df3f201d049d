"""A late bar costs the stream no look at older months of its symbol, and all tables end where a batch job ends."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.operators import reports
from candela.operators.outcomes import signal_fills
from candela.plans.signal_run import signal_frame
from candela.sinks.storage import new_run_folder
from candela.sources.bars import bar_schema, bar_series
from candela.streaming import refresh
from tests.conftest import normalise


def made_up_bars(spark):
    """Hourly prices of one invented symbol over three months, with waves that cross the rules' limits."""
    n = F.col("id")
    values = {f.name: F.round(100 + 40 * F.sin(n / (3 + i)), 3) for i, f in enumerate(bar_schema()) if f.name in L.BAR_NUMERIC_COLUMNS}
    at = F.timestamp_seconds(F.lit(1_704_067_200) + n * 3600).cast("timestamp_ntz")
    return spark.range(0, 2000, 1, 2).select(
        "id", F.lit("MADE-UP").alias(L.SYMBOL), F.lit("index").alias(L.MARKET), at.alias(L.DATETIME),
        *[v.alias(c) for c, v in values.items()], at.alias(L.INGESTED_AT))


@pytest.mark.parametrize("kept", ["signals", "latest", "counts", "fills"])
def test_late_bar_after_older_months_are_unreadable(spark, kept):
    root = new_run_folder(spark, "late").removeprefix("file:")
    bars = made_up_bars(spark)
    late = F.col("id").isin(1700, 1999)
    flags = {name: name == kept for name in ("latest", "counts", "fills")}
    handler = refresh.SignalRefresh(refresh.StreamTables(root), f"{root}/staged", **flags)
    handler(bars.where(~late).drop("id"), 0)
    for file in Path(root).glob("bars_1m_current/bar_month=2024-01/*.parquet"):
        file.write_bytes(b"damaged on purpose for this test")
    handler(bars.where(late).drop("id"), 1)

    series = bar_series(bars, [*L.RULE_INPUT_COLUMNS, "open_price"])
    frame = signal_frame(series, "1m")
    got, expected = {
        "signals": lambda: (refresh.signal_table(spark, root).select(*L.STORED_COLUMNS), frame.select(*L.STORED_COLUMNS)),
        "latest": lambda: (refresh.latest_signals(spark, root), reports.latest_row_per_key(frame, refresh.LATEST_COLUMNS)),
        "counts": lambda: (refresh.signal_counts(spark, root), reports.class_counts_per_day(frame)),
        "fills": lambda: (refresh.filled_signals(spark, root), signal_fills(frame)),
    }[kept]()
    assert expected.count() > 0
    assert normalise(got.select(*expected.columns).collect()) == normalise(expected.collect())


def test_new_rows_are_written_once_and_old_ones_keep_their_ids(spark):
    root = new_run_folder(spark, "once").removeprefix("file:")
    bars = made_up_bars(spark)
    late = F.col("id").isin(1700, 1999)
    handler = refresh.SignalRefresh(refresh.StreamTables(root), f"{root}/staged", latest=False, counts=False)
    handler(bars.where(~late).drop("id"), 0)
    for table in ("bars", "signals"):
        copies = [str(folder) for folder in Path(root).glob(f"staged/000000000/*{table}")]
        assert spark.read.parquet(*copies).count() == 0
    ids = refresh.signal_table(spark, root).select(L.SIGNAL_ID, L.SYMBOL, L.DATETIME).collect()
    handler(bars.where(late).drop("id"), 1)
    now = refresh.signal_table(spark, root).select(L.SIGNAL_ID, L.SYMBOL, L.DATETIME).collect()
    assert set(ids) < set(now)
    assert len({row[L.SIGNAL_ID] for row in now}) == len(now) == len(ids) + 2
