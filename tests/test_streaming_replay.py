"""A batch that stops while it replaces a table loses no rows when it is replayed."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.plans.signal_run import analyze_bars, stored_rows
from candela.sinks.partitioned import MONTH, staged_once
from candela.sources.bars import read_bars
from candela.streaming import refresh


class Stopped(Exception):
    """Stands for a lost process."""


def stop_while_replacing(table: str):
    """A replacement that leaves one row in each month of ``table`` and then stops."""
    replace = refresh.replace_partitions

    def run(content, path, staging):
        if not path.endswith(table):
            return replace(content, path, staging)
        (staged_once(content, staging).dropDuplicates([MONTH]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path))
        raise Stopped

    return run


def test_replay_after_a_stop_between_writes(spark, sf0001, monkeypatch):
    root = tempfile.mkdtemp(prefix="candela-replay-")
    bars = read_bars(spark, sf0001, "1m")
    late = F.pmod(F.xxhash64(L.SYMBOL, L.DATETIME), F.lit(3)) == 0
    handler = refresh.SignalRefresh(refresh.StreamTables(root), f"{root}/staged", latest=False, counts=False)
    handler(bars.where(~late), 0)
    for table in ("bars_1m_current", "trade_signals_1m"):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(refresh, "replace_partitions", stop_while_replacing(table))
            handler(bars.where(late), 1)
    handler(bars.where(late), 1)
    got = refresh.signal_table(spark, root)
    expected = stored_rows(analyze_bars(bars, "1m"))
    assert got.count() == expected.count() == got.select(L.SIGNAL_ID).distinct().count()
    assert got.select(*L.STORED_COLUMNS).exceptAll(expected).count() == 0
