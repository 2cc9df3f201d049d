"""SQL generated for external databases: identifiers are checked, statements are complete."""

from __future__ import annotations

import pytest

from candela.functions import labels as L
from candela.sinks.jdbc_sync import create_table_statement, merge_statement
from candela.sources.jdbc import checked_identifier, jdbc_read_options, time_bounds_query


@pytest.mark.parametrize("name", ["bars_1d", "dbo.bars_1d", "[dbo].[stock_data_1h]", '"x"'])
def test_plain_identifiers_pass(name):
    assert checked_identifier(name) == name


# Made-up hostile table names, to show they are refused before reaching SQL.
@pytest.mark.parametrize("name", ["", "bars; DROP TABLE x", "a b", "x--", "1abc"])
def test_other_identifiers_are_refused(name):
    with pytest.raises(ValueError):
        checked_identifier(name)


def test_merge_updates_19_columns_and_inserts_21():
    sql = merge_statement("dbo.trade_signals_1d", "dbo.trade_signals_1d_staging")
    assert "ON t.symbol = s.symbol AND t.datetime = s.datetime" in sql
    assert sql.count(" = s.") == len(L.REPLACED_COLUMNS) + 2
    assert "WHEN NOT MATCHED BY TARGET THEN INSERT" in sql and sql.rstrip().endswith(";")
    ddl = create_table_statement("trade_signals_1d")
    assert "IDENTITY(1,1)" in ddl and all(c in ddl for c in L.STORED_COLUMNS)


def test_partitioned_read_options():
    opts = jdbc_read_options("jdbc:sqlserver://h", "bars_1d", "2012-01-02", "2026-12-31", 32, {"user": "u"})
    assert opts["partitionColumn"] == "datetime" and opts["numPartitions"] == "32"
    assert opts["user"] == "u"
    assert "MIN(datetime)" in time_bounds_query("bars_1d")
