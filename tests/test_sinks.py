"""Signal table upserts, ids, table naming and CSV exports."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.plans.signal_jobs import late_bar_recompute
from candela.plans.signal_run import analyze_bars, stored_rows
from candela.sinks.csv_export import export_csv, export_csv_by_symbol
from candela.sinks.signal_table import SignalTable, change_summary, signal_table_name
from candela.sources.bars import read_bars, signal_table_schema


def stored_row(symbol, when, close, signal=""):
    row = {c: "" for c in L.STORED_COLUMNS}
    row.update({L.SYMBOL: symbol, L.DATETIME: when, "close_price": close,
                L.BUY_SIGNALS: 0.0, L.SELL_SIGNALS: 0.0, L.TRADE_SIGNAL: signal})
    return row


def frame(spark, rows, with_id=False):
    schema = signal_table_schema(with_id=with_id)
    return spark.createDataFrame([[r.get(f.name) for f in schema.fields] for r in rows], schema)


@pytest.mark.parametrize("source,target", [
    ("stock_data_1d", "trade_signals_1d"), ("[dbo].[stock_data_1h]", "trade_signals_1h"),
    ("stock_data", "trade_signals_data"), ("prices", "trade_signals"), ("", "trade_signals"),
])
def test_table_names(source, target):
    assert signal_table_name(source) == target


def test_upsert_keeps_ids_history_and_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="candela-table-")
    t1, t2, t3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
    table = SignalTable(spark, root, "trade_signals_1d")
    first = [dict(stored_row("A", t1, 1.0), id=1), dict(stored_row("A", t2, 2.0), id=2)]
    table.load(frame(spark, first, with_id=True))
    update = frame(spark, [stored_row("A", t2, 20.0, L.BUY), stored_row("A", t3, 30.0)])
    after = {(r[L.DATETIME], r["id"]): r for r in table.upsert(update).collect()}
    assert set(after) == {(t1, 1), (t2, 2), (t3, 3)}
    assert after[(t1, 1)]["close_price"] == 1.0
    assert after[(t2, 2)]["close_price"] == 20.0 and after[(t2, 2)][L.TRADE_SIGNAL] == L.BUY
    before = sorted(tuple(r) for r in table.read().collect())
    again = sorted(tuple(r) for r in table.upsert(update).collect())
    assert again == before
    assert len(table.versions()) == 3


def test_upsert_rejects_repeated_source_keys(spark):
    root = tempfile.mkdtemp(prefix="candela-table-")
    t1 = dt.datetime(2024, 1, 1)
    table = SignalTable(spark, root, "trade_signals_1d")
    with pytest.raises(ValueError):
        table.upsert(frame(spark, [stored_row("A", t1, 1.0), stored_row("A", t1, 2.0)]))
    assert table.read().count() == 0


def test_upsert_leaves_the_files_of_other_years_alone(spark):
    table = SignalTable(spark, tempfile.mkdtemp(prefix="candela-table-"), "trade_signals_1d")
    times = [dt.datetime(y, 1, 5) for y in (2021, 2022, 2023)]
    undated = dict(stored_row("A", None, 9.0), id=9)
    table.load(frame(spark, [undated, *[dict(stored_row("A", t, 1.0), id=i) for i, t in enumerate(times)]], with_id=True))
    before = table.year_folders()
    table.upsert(frame(spark, [stored_row("A", times[1], 5.0), stored_row("B", dt.datetime(2024, 4, 1), 6.0)]))
    after = table.year_folders()
    assert {y for y in after if after[y] != before.get(y)} == {"2022", "2024"}
    want = {(9, None, 9.0), (0, times[0], 1.0), (1, times[1], 5.0), (2, times[2], 1.0), (10, dt.datetime(2024, 4, 1), 6.0)}
    assert {(r["id"], r[L.DATETIME], r["close_price"]) for r in table.read().collect()} == want
    assert table.read(1).count() == 4
    table.load(table.read())
    assert {(r["id"], r[L.DATETIME], r["close_price"]) for r in table.read().collect()} == want
    assert len({folder.rpartition("/")[0] for folder in table.year_folders().values()}) == 1


def test_a_large_year_is_written_by_several_tasks(spark):
    table = SignalTable(spark, tempfile.mkdtemp(prefix="candela-table-"), "trade_signals_1m")
    rows = spark.range(200_000).select(F.col("id"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in signal_table_schema(False).fields if f.name not in ("symbol", "datetime")],
                                       F.sha2(F.col("id").cast("string"), 256).alias("symbol"), F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("datetime"))
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m")
    try:
        table.load(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    assert len(table.read().inputFiles()) > 1 and table.read().count() == 200_000


def test_upsert_updates_every_copy_of_a_repeated_target_key(spark):
    root = tempfile.mkdtemp(prefix="candela-table-")
    t1 = dt.datetime(2024, 1, 1)
    table = SignalTable(spark, root, "s")
    table.load(frame(spark, [dict(stored_row("A", t1, 1.0), id=7), dict(stored_row("A", t1, 1.0), id=9)], True))
    out = table.upsert(frame(spark, [stored_row("A", t1, 5.0)])).collect()
    assert sorted((r["id"], r["close_price"]) for r in out) == [(7, 5.0), (9, 5.0)]


def test_real_run_twice_changes_nothing(spark, sf0001):
    root = tempfile.mkdtemp(prefix="candela-table-")
    rows = stored_rows(analyze_bars(read_bars(spark, sf0001, "1d"), "1d"))
    table = SignalTable(spark, root, "trade_signals_1d")
    first = table.upsert(rows)
    ids = first.select("id").distinct().count()
    assert ids == first.count() == rows.count() == first.agg(F.max("id")).first()[0]
    second = table.upsert(rows)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    summary = change_summary(second, rows).agg(*[F.sum(c).alias(c) for c in
                                                 ["inserted", "updated", "unchanged", "kept"]]).first()
    assert summary["inserted"] == 0 and summary["updated"] == 0 and summary["kept"] == 0


def test_csv_round_trip_and_symbol_outputs(spark):
    # Made-up symbols whose sanitised names collide, and one with leading zeros.
    base = dt.datetime(2024, 1, 1)
    rows = []
    for s in ["0050", "BRK.B", "BRK-B"]:
        for i in range(3):
            rows.append((s, base + dt.timedelta(days=i), float(i), "" if i else L.MA_BREAK_ABOVE, None))
    df = spark.createDataFrame(rows, "symbol string, datetime timestamp_ntz, close_price double, "
                                     "MA_Cross string, volume double")
    out = tempfile.mkdtemp(prefix="candela-csv-")
    back = export_csv(df, f"{out}/all")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.fillna("", ["MA_Cross"]).collect()))
    per = export_csv_by_symbol(df, f"{out}/by_symbol")
    assert sorted(r[0] for r in per.select(L.SYMBOL).distinct().collect()) == ["0050", "BRK-B", "BRK.B"]
    part = sorted(glob.glob(f"{out}/all/part-*.csv"))[0]
    with open(part, encoding="utf-8") as fh:
        assert fh.readline().startswith("\ufeffsymbol,datetime,")


def test_csv_keeps_fractions_of_a_second_and_outer_white_space(spark):
    # Made-up symbols with outer white space.
    rows = [(" AB ", dt.datetime(2024, 1, 1, 9, 0, 0, 250000), 1.0, ""),
            ("CD\t", dt.datetime(2024, 1, 1, 9, 0, 0, 1), 2.0, ""),
            ("EF", dt.datetime(2024, 1, 1, 9, 0), 3.0, "")]
    df = spark.createDataFrame(rows, "symbol string, datetime timestamp_ntz, close_price double, MA_Cross string")
    out = tempfile.mkdtemp(prefix="candela-csv-")
    assert sorted(map(tuple, export_csv(df, f"{out}/all").collect())) == sorted(rows)
    assert sorted(map(tuple, export_csv_by_symbol(df, f"{out}/by_symbol").collect())) == sorted(rows)
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{out}/all/part-*.csv"))
    assert "2024-01-01 09:00:00.25," in text and "2024-01-01 09:00:00," in text


def test_changed_rows_complete_the_table_of_the_run_before(spark, sf0001):
    root = tempfile.mkdtemp(prefix="candela-late-")
    changed = late_bar_recompute(spark, sf0001, warehouse=root)
    full = stored_rows(analyze_bars(read_bars(spark, sf0001, "1d"), "1d"))
    now = SignalTable(spark, root, "trade_signals_1d").read().select(*L.STORED_COLUMNS)
    assert 0 < changed.count() < full.count()
    assert full.exceptAll(now).count() == 0 == now.exceptAll(full).count()
