"""Spark results equal the reference SQL statements run by DuckDB on the same tables."""

from __future__ import annotations

import duckdb
import pytest

from candela.plans import analysis_jobs, feed_jobs, outcome_jobs, outcome_sql, reference_sql, signal_jobs
from tests.conftest import data_root, normalise

TABLES = ["bars_1d", "bars_1h", "bars_1m", "instruments", "watchlists", "signal_history", "weight_sets"]


def without_ids(job):
    """The job's rows without their ids, after checking that these are unique positive numbers."""
    def run(spark, path):
        rows = job(spark, path)
        ids = [r.id for r in rows.select("id").collect()]
        assert len(set(ids)) == len(ids) and min(ids) > 0
        return rows.drop("id")
    return run


CASES = {
    "trade_scoring": (analysis_jobs.trade_scoring, reference_sql.TRADE_SCORING),
    "label_counts": (analysis_jobs.label_counts, reference_sql.LABEL_COUNTS),
    "custom_rule_scoring": (analysis_jobs.custom_rule_scoring, reference_sql.CUSTOM_RULE_SCORING),
    "latest_signals": (analysis_jobs.latest_signals, reference_sql.LATEST_SIGNALS),
    "signal_distribution": (analysis_jobs.signal_distribution, reference_sql.SIGNAL_DISTRIBUTION),
    "market_signal_distribution": (analysis_jobs.market_signal_distribution,
                                   reference_sql.MARKET_SIGNAL_DISTRIBUTION),
    "daily_signal_run": (without_ids(signal_jobs.daily_signal_run), reference_sql.DAILY_SIGNAL_RUN),
    "hourly_signal_run": (without_ids(signal_jobs.hourly_signal_run), reference_sql.HOURLY_SIGNAL_RUN),
    "minute_signal_run": (without_ids(signal_jobs.minute_signal_run), reference_sql.MINUTE_SIGNAL_RUN),
    "range_signals": (signal_jobs.range_signals, reference_sql.RANGE_SIGNALS),
    "hourly_time_parse": (feed_jobs.hourly_time_parse, reference_sql.HOURLY_TIME_PARSE),
    "bar_dedup": (feed_jobs.bar_dedup, reference_sql.BAR_DEDUP),
    "bar_order": (feed_jobs.bar_order, reference_sql.BAR_ORDER),
    "instrument_coverage": (feed_jobs.instrument_coverage, reference_sql.INSTRUMENT_COVERAGE),
    "table_profile": (feed_jobs.table_profile, reference_sql.TABLE_PROFILE),
    "strength_stats": (analysis_jobs.strength_stats, reference_sql.STRENGTH_STATS),
    "overall_summary": (analysis_jobs.overall_summary, reference_sql.OVERALL_SUMMARY),
    "custom_weight_scoring": (analysis_jobs.custom_weight_scoring, reference_sql.CUSTOM_WEIGHT_SCORING),
    "weight_set_comparison": (analysis_jobs.weight_set_comparison, reference_sql.WEIGHT_SET_COMPARISON),
    "upsert_change_summary": (signal_jobs.upsert_change_summary, reference_sql.UPSERT_CHANGE_SUMMARY),
    "signal_history_audit": (feed_jobs.signal_history_audit, reference_sql.SIGNAL_HISTORY_AUDIT),
    "bar_quality_profile": (feed_jobs.bar_quality_profile, reference_sql.BAR_QUALITY_PROFILE),
    "bar_validation": (feed_jobs.bar_validation, reference_sql.BAR_VALIDATION),
    "all_period_signal_run": (signal_jobs.all_period_signal_run, reference_sql.ALL_PERIOD_SIGNAL_RUN),
    "late_bar_recompute": (signal_jobs.late_bar_recompute, reference_sql.LATE_BAR_RECOMPUTE),
    "watchlist_parse": (feed_jobs.watchlist_parse, reference_sql.WATCHLIST_PARSE),
    "label_forward_returns": (outcome_jobs.label_forward_returns, outcome_sql.LABEL_FORWARD_RETURNS),
    "signal_backtest": (outcome_jobs.signal_backtest, outcome_sql.SIGNAL_BACKTEST),
    "portfolio_equity": (outcome_jobs.portfolio_equity, outcome_sql.PORTFOLIO_EQUITY),
    "daily_trend_confirmation": (outcome_jobs.daily_trend_confirmation, outcome_sql.DAILY_TREND_CONFIRMATION),
    "minute_bar_rollup": (outcome_jobs.minute_bar_rollup, outcome_sql.MINUTE_BAR_ROLLUP),
}


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    path = f"{data_root()}/{folder}"
    job, sql = CASES[name]
    expected = normalise(duck(path).execute(sql).fetchall())
    got = normalise(job(spark, path).collect())
    assert len(got) == len(expected)
    assert got == expected
