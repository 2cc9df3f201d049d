"""Values that once slipped through: padded times, infinite closes, padded text, files out of order."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.functions.exprs import parse_bar_time
from candela.operators.rules import RuleParams
from candela.plans.signal_run import analyze_bars
from candela.sinks.csv_export import export_csv, export_csv_by_symbol
from candela.sources.bars import read_bars


def test_a_time_padded_with_a_newline_is_no_time(spark):
    rows = spark.createDataFrame([("2024-01-02 09:00:00\n",), ("2024-01-02 09:00:00",)], "t string")
    assert [r[0] is None for r in rows.select(parse_bar_time("t")).collect()] == [True, False]


def _bars(spark, closes, **columns):
    start = dt.datetime(2024, 1, 1)
    rows = [(start + dt.timedelta(days=i), float(c), start) for i, c in enumerate(closes)]
    frame = spark.createDataFrame(rows, "datetime timestamp_ntz, close_price double, ingested_at timestamp_ntz")
    missing = [c for c in L.RULE_INPUT_COLUMNS if c not in (*frame.columns, L.SYMBOL, L.MARKET)]
    return frame.withColumns({c: F.lit(None).cast("double") for c in missing} | columns)


def test_an_infinite_close_is_no_anomaly_and_a_table_without_symbols_is_one_series(spark):
    bars = _bars(spark, [100 + i % 3 for i in range(30)] + [float("inf")] + [100 + i % 3 for i in range(5)])
    rows = analyze_bars(bars, "1d", columns=[c for c in L.RULE_INPUT_COLUMNS if c != L.MARKET]).collect()
    assert len(rows) == 36
    assert {r[L.SYMBOL] for r in rows} == {"Unknown"}
    assert {r[L.ANOMALY] for r in rows} == {L.NO_SIGNAL}


def test_rules_read_the_columns_they_are_told(spark):
    columns = [c for c in L.RULE_INPUT_COLUMNS if c != L.MARKET]
    bars = _bars(spark, [100, 101], rsi_7=F.lit(10.0))
    rows = analyze_bars(bars, "1d", columns=[*columns, "rsi_7"], params=RuleParams(rsi_column="rsi_7")).collect()
    assert {r["RSI_Signal"] for r in rows} == {L.RSI_OVERSOLD}


def test_csv_keeps_padded_text(spark):
    folder = tempfile.mkdtemp(prefix="candela-csv-")
    rows = spark.createDataFrame([(" AB ", 1.0)], "symbol string, close_price double")
    rows = rows.withColumns({c: F.lit("") for c in [*L.LABEL_COLUMNS_RULE_ORDER, L.TRADE_SIGNAL, L.SIGNAL_STRENGTH]})
    assert export_csv(rows, f"{folder}/out").first()["symbol"] == " AB "


def test_files_per_symbol_are_in_time_order(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="candela-csv-")
    frame = analyze_bars(read_bars(spark, sf0001, "1d"), "1d", chunk_days=365).drop("_chunk")
    export_csv_by_symbol(frame, f"{folder}/out", num_partitions=3)
    lines = spark.read.option("header", True).csv(f"{folder}/out").select("datetime", "symbol_dir", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("i"))
    by_file: dict[str, list] = {}
    for row in lines.orderBy("i").collect():
        by_file.setdefault(row["file"], []).append(row["datetime"])
    assert by_file
    assert all(times == sorted(times) for times in by_file.values())
