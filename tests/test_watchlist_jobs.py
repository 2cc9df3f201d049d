"""Watchlist runs and reports over watchlists made up from the symbols of the bar tables."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from candela.plans import analysis_jobs, reference_sql, signal_jobs
from candela.sinks.storage import new_run_folder
from candela.sources.bars import WATCHLISTS_SCHEMA
from tests.conftest import normalise


@pytest.fixture(scope="module")
def folder(spark, sf0001):
    """The bar tables with watchlists that ask for one symbol under different markets."""
    out = tempfile.mkdtemp(prefix="candela-lists-")
    for table in ("bars_1d", "bars_1h", "bars_1m"):
        shutil.copy(f"{sf0001}/{table}.parquet", f"{out}/{table}.parquet")
    rows = []
    for period in ("1d", "1h", "1m"):
        pairs = duckdb.sql(f"SELECT DISTINCT symbol, market FROM '{out}/bars_{period}.parquet' ORDER BY 1 LIMIT 2").fetchall()
        text = ", ".join(s for s, _ in pairs) + f",,{pairs[0][0]} , Z00001"
        for market in (None, pairs[0][1], "no such market"):
            rows.append((len(rows), "made up", market, period, text, dt.datetime(2024, 1, 1)))
    spark.createDataFrame(rows, WATCHLISTS_SCHEMA).coalesce(1).write.parquet(f"{out}/watchlists.parquet")
    return out


@pytest.fixture(scope="module")
def expected(folder):
    con = duckdb.connect()
    for t in ("bars_1d", "bars_1h", "bars_1m"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    con.execute(f"CREATE VIEW watchlists AS SELECT * FROM '{folder}/watchlists.parquet/*.parquet'")
    return con.execute(reference_sql.WATCHLIST_SIGNAL_RUN).fetchall()


def test_rows_of_each_watchlist(spark, folder, expected):
    got = normalise(signal_jobs.watchlist_signal_run(spark, folder).collect())
    assert len(got) > 0 and got == normalise(expected)


def test_report_counts_the_same_rows(spark, folder, expected):
    report = {r.watchlist_id: r for r in analysis_jobs.watchlist_report(spark, folder).collect()}
    assert len(report) == 9
    for key, r in report.items():
        rows = [e for e in expected if e[0] == key]
        assert r.requested == 3 and r.bars == len(rows)
        assert r.signal_bars == sum(e[4] != "" for e in rows) == r.buy_bars + r.sell_bars
        assert (r.found > 0) == (len(rows) > 0)


def test_alerts_are_the_differences_between_two_runs(spark, folder):
    since = dt.datetime(2025, 1, 1)
    earlier = new_run_folder(spark, "before")
    for table in ("bars_1d", "bars_1h", "bars_1m", "watchlists"):
        rows = spark.read.parquet(f"{folder}/{table}.parquet")
        rows = rows if table == "watchlists" else rows.where(F.col("ingested_at") < F.lit(since).cast("timestamp_ntz"))
        rows.write.parquet(f"{earlier}/{table}.parquet")
    old, new = ({(r.watchlist_id, r.symbol, r.datetime): (r.Trade_Signal, r.Signal_Strength) for r in signal_jobs.watchlist_signal_run(spark, d).collect()}
                for d in (earlier, folder))
    none = ("", "")
    expected = {(*k, old.get(k, none)[0], *new.get(k, none)) for k in old.keys() | new.keys() if old.get(k, none)[0] != new.get(k, none)[0]}
    found = [tuple(r) for r in signal_jobs.watchlist_alerts(spark, folder, str(since)).collect()]
    assert set(found) == expected and len(found) == len(expected) > 0
