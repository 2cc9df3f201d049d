"""Reference SQL (DuckDB dialect) stating what the signal queries return.

These statements restate the rules over whole-series windows, independently
of the engine's sliced windows, and serve as an executable specification in
tests: a query's Spark result must equal what its statement returns over the
same Parquet tables registered as views under their table names.

Weights are cast to DOUBLE (a literal such as ``1.4`` is DECIMAL in SQL) and
added left to right in rule order, exactly like the engine.
"""

from __future__ import annotations

from candela.functions import labels as L


def _series(table: str, text_time: bool = False, market: str | None = None) -> str:
    """Current delivery per (symbol, bar time), NaN as NULL."""
    num = ",\n    ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in L.BAR_NUMERIC_COLUMNS)
    if text_time:
        bar_time = (
            "CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') "
            "THEN try_strptime(replace(datetime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END"
        )
        order = "ingested_at DESC, datetime ASC"
    else:
        bar_time = "datetime"
        order = "ingested_at DESC"
    where = f" AND market = '{market}'" if market else ""
    return f"""
  SELECT symbol, market, bt AS datetime,
    {num},
    ingested_at
  FROM (SELECT *, {bar_time} AS bt FROM {table}) t
  WHERE bt IS NOT NULL{where}
  QUALIFY row_number() OVER (PARTITION BY symbol, bt ORDER BY {order}) = 1
"""


def _up(a: str, b: str, pa: str, pb: str) -> str:
    return f"({a} > {b} AND {pa} <= {pb})"


def _down(a: str, b: str, pa: str, pb: str) -> str:
    return f"({a} < {b} AND {pa} >= {pb})"


def _score(rules, weights=None, extra=()) -> str:
    w = weights or L.DEFAULT_WEIGHTS
    expr = "0.0::DOUBLE"
    for column, label, key in rules:
        expr = f"({expr} + CASE WHEN {column} = '{label}' THEN {float(w.get(key, 0.0))!r}::DOUBLE ELSE 0.0::DOUBLE END)"
    for column, label, weight in extra:
        expr = f"({expr} + CASE WHEN {column} = '{label}' THEN {float(weight)!r}::DOUBLE ELSE 0.0::DOUBLE END)"
    return expr


def _class(m: float) -> str:
    return (f"CASE WHEN Sell_Signals >= {m + 1!r}::DOUBLE THEN '{L.STRONG_SELL}' "
            f"WHEN Sell_Signals >= {m!r}::DOUBLE THEN '{L.SELL}' "
            f"WHEN Buy_Signals >= {m + 1!r}::DOUBLE THEN '{L.STRONG_BUY}' "
            f"WHEN Buy_Signals >= {m!r}::DOUBLE THEN '{L.BUY}' ELSE '' END")


_STRENGTH = (f"CASE WHEN Trade_Signal IN ('{L.BUY}', '{L.STRONG_BUY}') "
             f"THEN '{L.BULL_PREFIX}' || printf('%.1f', Buy_Signals) || '{L.SCORE_SUFFIX}' "
             f"WHEN Trade_Signal IN ('{L.SELL}', '{L.STRONG_SELL}') "
             f"THEN '{L.BEAR_PREFIX}' || printf('%.1f', Sell_Signals) || '{L.SCORE_SUFFIX}' ELSE '' END")


def signals_sql(table: str = "bars_1d", text_time: bool = False, market: str | None = None,
                min_score: float = L.DEFAULT_MIN_SCORE, extra_buy=(), extra_sell=()) -> str:
    """WITH-clause text defining ``scored``: every series row with labels, scores and class."""
    return f"""
WITH series AS ({_series(table, text_time, market)}),
w1 AS (
  SELECT *,
    lag(ma5) OVER w AS p_ma5, lag(ma20) OVER w AS p_ma20, lag(dif) OVER w AS p_dif,
    lag(macd) OVER w AS p_macd, lag(k_value) OVER w AS p_k, lag(d_value) OVER w AS p_d,
    lag(ema12) OVER w AS p_e12, lag(ema26) OVER w AS p_e26, lag(cci) OVER w AS p_cci,
    lag(mom) OVER w AS p_mom,
    count(close_price) OVER p10 AS c_cnt, count(dif) OVER p10 AS d_cnt,
    max(close_price) OVER p10 AS c_max, min(close_price) OVER p10 AS c_min,
    max(dif) OVER p10 AS d_max, min(dif) OVER p10 AS d_min,
    avg(volume) OVER l20 AS vol_mean,
    last_value(close_price IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fclose
  FROM series
  WINDOW w AS (PARTITION BY symbol ORDER BY datetime),
         p10 AS (PARTITION BY symbol ORDER BY datetime ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
         l20 AS (PARTITION BY symbol ORDER BY datetime ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
w2 AS (
  SELECT *, CASE WHEN lag(fclose) OVER w <> 0 THEN fclose / lag(fclose) OVER w - 1 END AS r
  FROM w1 WINDOW w AS (PARTITION BY symbol ORDER BY datetime)
),
w3 AS (
  SELECT *, count(r) OVER l20 AS r_cnt, avg(r) OVER l20 AS r_mean, stddev_samp(r) OVER l20 AS r_sd
  FROM w2 WINDOW l20 AS (PARTITION BY symbol ORDER BY datetime ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
labelled AS (
  SELECT *,
    CASE WHEN {_down('ma5', 'ma20', 'p_ma5', 'p_ma20')} THEN '{L.MA_BREAK_BELOW}'
         WHEN {_up('ma5', 'ma20', 'p_ma5', 'p_ma20')} THEN '{L.MA_BREAK_ABOVE}' ELSE '' END AS MA_Cross,
    CASE WHEN close_price < bb_lower THEN '{L.BB_BELOW_LOWER}'
         WHEN close_price > bb_upper THEN '{L.BB_ABOVE_UPPER}' ELSE '' END AS BB_Signal,
    CASE WHEN {_down('dif', 'macd', 'p_dif', 'p_macd')} THEN '{L.MACD_DEATH_CROSS}'
         WHEN {_up('dif', 'macd', 'p_dif', 'p_macd')} THEN '{L.MACD_GOLDEN_CROSS}' ELSE '' END AS MACD_Cross,
    CASE WHEN close_price > ma20 THEN '{L.TREND_BULLISH}' ELSE '{L.TREND_BEARISH}' END AS Trend,
    CASE WHEN c_cnt = 10 AND d_cnt = 10 AND close_price > c_max AND dif < d_max THEN '{L.DIV_TOP}'
         WHEN c_cnt = 10 AND d_cnt = 10 AND close_price < c_min AND dif > d_min THEN '{L.DIV_BOTTOM}'
         ELSE '' END AS MACD_Div,
    CASE WHEN abs(coalesce(CASE WHEN r_cnt = 20 THEN (r - r_mean) / nullif(r_sd, 0) END, 0)) > 3
         THEN '{L.ANOMALY_LABEL}' ELSE '' END AS Anomaly,
    CASE WHEN rsi_14 > 30 AND rsi_14 <= 35 THEN '{L.RSI_NEAR_OVERSOLD}'
         WHEN rsi_14 < 70 AND rsi_14 >= 65 THEN '{L.RSI_NEAR_OVERBOUGHT}'
         WHEN rsi_14 <= 30 THEN '{L.RSI_OVERSOLD}'
         WHEN rsi_14 >= 70 THEN '{L.RSI_OVERBOUGHT}' ELSE '' END AS RSI_Signal,
    CASE WHEN k_value < 20 AND d_value < 20 THEN '{L.KD_OVERSOLD}'
         WHEN k_value > 80 AND d_value > 80 THEN '{L.KD_OVERBOUGHT}'
         WHEN {_down('k_value', 'd_value', 'p_k', 'p_d')} THEN '{L.KD_CROSS_DOWN}'
         WHEN {_up('k_value', 'd_value', 'p_k', 'p_d')} THEN '{L.KD_CROSS_UP}' ELSE '' END AS KD_Signal,
    CASE WHEN close_price <= bb_lower * 1.02::DOUBLE THEN '{L.SR_NEAR_SUPPORT}'
         WHEN close_price >= bb_upper * 0.98::DOUBLE THEN '{L.SR_NEAR_RESISTANCE}' ELSE '' END AS SR_Signal,
    CASE WHEN volume > vol_mean * 1.5::DOUBLE THEN '{L.VOLUME_SPIKE}' ELSE '' END AS Volume_Anomaly,
    CASE WHEN {_down('ema12', 'ema26', 'p_e12', 'p_e26')} THEN '{L.EMA_DEATH_CROSS}'
         WHEN {_up('ema12', 'ema26', 'p_e12', 'p_e26')} THEN '{L.EMA_GOLDEN_CROSS}' ELSE '' END AS EMA_Cross,
    CASE WHEN {_down('cci', '0', 'p_cci', '0')} THEN '{L.CCI_CROSS_DOWN}'
         WHEN {_up('cci', '0', 'p_cci', '0')} THEN '{L.CCI_CROSS_UP}'
         WHEN cci <= -100 THEN '{L.CCI_OVERSOLD}'
         WHEN cci >= 100 THEN '{L.CCI_OVERBOUGHT}' ELSE '' END AS CCI_Signal,
    CASE WHEN willr <= -80 THEN '{L.WILLR_OVERSOLD}'
         WHEN willr >= -20 THEN '{L.WILLR_OVERBOUGHT}' ELSE '' END AS WILLR_Signal,
    CASE WHEN {_down('mom', '0', 'p_mom', '0')} THEN '{L.MOM_TURN_NEGATIVE}'
         WHEN {_up('mom', '0', 'p_mom', '0')} THEN '{L.MOM_TURN_POSITIVE}' ELSE '' END AS MOM_Signal
  FROM w3
),
scores AS (
  SELECT *, {_score(L.BUY_RULES, extra=extra_buy)} AS Buy_Signals,
            {_score(L.SELL_RULES, extra=extra_sell)} AS Sell_Signals
  FROM labelled
),
classed AS (SELECT *, {_class(min_score)} AS Trade_Signal FROM scores),
scored AS (SELECT *, {_STRENGTH} AS Signal_Strength FROM classed)
"""


STORED = ", ".join(L.STORED_COLUMNS)
DAILY = signals_sql()


def _rule(col: str) -> str:
    return DAILY + f"SELECT symbol, datetime, {col} FROM scored"


# One statement per query whose result SQL can state exactly.
MA_CROSS = _rule(L.MA_CROSS)
BOLLINGER_BREAK = _rule(L.BB_SIGNAL)
MACD_CROSS = _rule(L.MACD_CROSS)
TREND = _rule(L.TREND)
MACD_DIVERGENCE = _rule(L.MACD_DIV)
RETURN_ANOMALY = _rule(L.ANOMALY)
RSI_ZONE = _rule(L.RSI_SIGNAL)
KD_SIGNAL = _rule(L.KD_SIGNAL)
SUPPORT_RESISTANCE = _rule(L.SR_SIGNAL)
VOLUME_SPIKE = _rule(L.VOLUME_ANOMALY)
EMA_CROSS = _rule(L.EMA_CROSS)
CCI_SIGNAL = _rule(L.CCI_SIGNAL)
WILLR_ZONE = _rule(L.WILLR_SIGNAL)
MOMENTUM_TURN = _rule(L.MOM_SIGNAL)

TRADE_SCORING = DAILY + "SELECT symbol, datetime, Buy_Signals, Sell_Signals, Trade_Signal, Signal_Strength FROM scored"

CUSTOM_RULE_SCORING = signals_sql(
    min_score=2.5,
    extra_buy=[(L.SR_SIGNAL, L.SR_NEAR_SUPPORT, 0.5)],
    extra_sell=[(L.SR_SIGNAL, L.SR_NEAR_RESISTANCE, 0.5)],
) + "SELECT symbol, datetime, Buy_Signals, Sell_Signals, Trade_Signal, Signal_Strength FROM scored"

THRESHOLD_SWEEP = DAILY + """, ms AS (SELECT unnest([2.0, 2.5, 3.0, 3.5, 4.0]::DOUBLE[]) AS min_score)
SELECT min_score,
  CASE WHEN Sell_Signals >= min_score + 1 THEN '{ss}' WHEN Sell_Signals >= min_score THEN '{s}'
       WHEN Buy_Signals >= min_score + 1 THEN '{sb}' WHEN Buy_Signals >= min_score THEN '{b}' ELSE '' END
    AS Trade_Signal,
  count(*)::BIGINT AS bars
FROM scored, ms GROUP BY ALL""".format(ss=L.STRONG_SELL, s=L.SELL, sb=L.STRONG_BUY, b=L.BUY)

CONFLICTING_SCORES = DAILY + """SELECT symbol, datetime, Buy_Signals, Sell_Signals, Trade_Signal FROM scored
WHERE Buy_Signals >= 3.0::DOUBLE AND Sell_Signals >= 3.0::DOUBLE"""

LABEL_COUNTS = DAILY + "SELECT label_column, label, count(*)::BIGINT AS bars FROM (\n" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS label_column, {c} AS label FROM scored" for c in L.LABEL_COLUMNS_RULE_ORDER
) + "\n) WHERE label <> '' GROUP BY ALL"

SIGNAL_COVERAGE = DAILY + """SELECT symbol, count(*)::BIGINT AS total_bars,
  count(*) FILTER (WHERE Trade_Signal <> '')::BIGINT AS signal_bars,
  100.0::DOUBLE * count(*) FILTER (WHERE Trade_Signal <> '') / count(*) AS signal_pct
FROM scored GROUP BY symbol"""

SIGNAL_COVERAGE_BY_PERIOD = "\nUNION ALL\n".join(
    "SELECT * FROM (" + signals_sql(table, text_time=(table == "bars_1h")) + f"""SELECT '{table}' AS table_name,
  symbol, count(*)::BIGINT AS total_bars,
  count(*) FILTER (WHERE Trade_Signal <> '')::BIGINT AS signal_bars,
  100.0::DOUBLE * count(*) FILTER (WHERE Trade_Signal <> '') / count(*) AS signal_pct
FROM scored GROUP BY symbol)""" for table in ("bars_1d", "bars_1h", "bars_1m"))

SIGNAL_DISTRIBUTION = DAILY + """, c AS (SELECT symbol, Trade_Signal, count(*)::BIGINT AS bars FROM scored GROUP BY ALL)
SELECT symbol, Trade_Signal, bars, 100.0::DOUBLE * bars / sum(bars) OVER (PARTITION BY symbol) AS pct
FROM c QUALIFY Trade_Signal <> ''"""

MARKET_SIGNAL_DISTRIBUTION = DAILY + """, c AS (SELECT market, Trade_Signal, count(*)::BIGINT AS bars FROM scored GROUP BY ALL)
SELECT market, Trade_Signal, bars, 100.0::DOUBLE * bars / sum(bars) OVER (PARTITION BY market) AS pct FROM c"""

LATEST_SIGNALS = DAILY + """, s AS (
  SELECT symbol, datetime, Trade_Signal, Signal_Strength,
         row_number() OVER (PARTITION BY symbol ORDER BY datetime DESC) AS r,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM scored WHERE Trade_Signal <> '')
SELECT symbol, datetime, strftime(datetime, '%Y-%m-%d') AS signal_date, Trade_Signal, Signal_Strength,
       (least(n, 3) - r + 1)::INTEGER AS position
FROM s WHERE r <= 3"""

DAILY_SIGNAL_COUNTS = DAILY + f"""SELECT datetime, count(*)::BIGINT AS symbols,
  count(*) FILTER (WHERE Trade_Signal = '{L.BUY}')::BIGINT AS buys,
  count(*) FILTER (WHERE Trade_Signal = '{L.STRONG_BUY}')::BIGINT AS strong_buys,
  count(*) FILTER (WHERE Trade_Signal = '{L.SELL}')::BIGINT AS sells,
  count(*) FILTER (WHERE Trade_Signal = '{L.STRONG_SELL}')::BIGINT AS strong_sells
FROM scored GROUP BY datetime"""

LATEST_SIGNAL_PER_SYMBOL = DAILY + """SELECT symbol, datetime, close_price, Trade_Signal, Signal_Strength,
  Buy_Signals, Sell_Signals FROM scored
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY datetime DESC) = 1"""

# The stored rows of each run without their ids, which may be any unique positive numbers.
DAILY_SIGNAL_RUN = DAILY + f"SELECT {STORED} FROM scored"
HOURLY_SIGNAL_RUN = signals_sql("bars_1h", text_time=True) + f"SELECT {STORED} FROM scored"
MINUTE_SIGNAL_RUN = signals_sql("bars_1m") + f"SELECT {STORED} FROM scored"
MARKET_SIGNAL_RUN = signals_sql(market="stock_tw") + f"SELECT {STORED} FROM scored"
RANGE_SIGNALS = DAILY + f"""SELECT {STORED} FROM scored
WHERE datetime >= TIMESTAMP '2025-01-01 00:00:00' AND datetime < TIMESTAMP '2025-07-01 00:00:00'"""

HOURLY_TIME_PARSE = """SELECT symbol, datetime, ingested_at,
  CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(replace(datetime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS bar_time
FROM bars_1h"""

TABLE_PROFILE = """SELECT 'bars_1d' AS table_name, count(*)::BIGINT AS row_count, min(datetime) AS first_time,
  max(datetime) AS last_time FROM bars_1d
UNION ALL SELECT 'bars_1h', count(*)::BIGINT, min(bar_time), max(bar_time) FROM (""" + HOURLY_TIME_PARSE + """)
UNION ALL SELECT 'bars_1m', count(*)::BIGINT, min(datetime), max(datetime) FROM bars_1m"""

TIME_RANGE_SCAN = """SELECT * FROM bars_1d
WHERE datetime >= TIMESTAMP '2024-01-01 00:00:00' AND datetime < TIMESTAMP '2024-04-01 00:00:00'"""

BAR_DEDUP = """SELECT * FROM bars_1m WHERE datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, datetime ORDER BY ingested_at DESC) = 1"""

BAR_ORDER = """SELECT symbol, datetime,
  (row_number() OVER (PARTITION BY symbol ORDER BY datetime) - 1)::BIGINT AS bar_index
FROM (SELECT DISTINCT symbol, datetime FROM bars_1d WHERE datetime IS NOT NULL)"""

EXPORT_NAME_COLLISIONS = """WITH s AS (
  SELECT DISTINCT symbol, regexp_replace(symbol, '[^A-Za-z0-9]+', '_', 'g') || '_bars_1d.csv' AS file_name
  FROM bars_1d)
SELECT symbol, file_name, count(*) OVER (PARTITION BY file_name) > 1 AS collides FROM s"""

INSTRUMENT_COVERAGE = """WITH i AS (SELECT symbol, count(*) AS n FROM instruments GROUP BY 1),
d AS (SELECT symbol, count(*) AS n FROM bars_1d GROUP BY 1),
h AS (SELECT symbol, count(*) AS n FROM bars_1h GROUP BY 1),
m AS (SELECT symbol, count(*) AS n FROM bars_1m GROUP BY 1),
s AS (SELECT symbol FROM i UNION SELECT symbol FROM d UNION SELECT symbol FROM h UNION SELECT symbol FROM m)
SELECT s.symbol, coalesce(i.n, 0)::BIGINT AS instrument_rows, coalesce(d.n, 0)::BIGINT AS rows_1d,
  coalesce(h.n, 0)::BIGINT AS rows_1h, coalesce(m.n, 0)::BIGINT AS rows_1m
FROM s LEFT JOIN i USING (symbol) LEFT JOIN d USING (symbol) LEFT JOIN h USING (symbol)
LEFT JOIN m USING (symbol)"""

STRENGTH_STATS = DAILY + f"""SELECT symbol, side, count(*)::BIGINT AS bars, avg(score) AS mean_score,
  max(score) AS max_score FROM (
  SELECT symbol, 'buy' AS side, Buy_Signals AS score FROM scored WHERE Trade_Signal IN ('{L.BUY}', '{L.STRONG_BUY}')
  UNION ALL
  SELECT symbol, 'sell' AS side, Sell_Signals AS score FROM scored WHERE Trade_Signal IN ('{L.SELL}', '{L.STRONG_SELL}')
) GROUP BY ALL"""

OVERALL_SUMMARY = "\nUNION ALL\n".join(
    "SELECT * FROM (" + signals_sql(table, text_time=(table == "bars_1h")) + f"""SELECT '{table}' AS table_name,
  count(*)::BIGINT AS total_bars,
  count(*) FILTER (WHERE Trade_Signal <> '')::BIGINT AS signal_bars,
  100.0::DOUBLE * count(*) FILTER (WHERE Trade_Signal <> '') / count(*) AS signal_pct,
  count(*) FILTER (WHERE Trade_Signal IN ('{L.BUY}', '{L.STRONG_BUY}'))::BIGINT AS buy_bars,
  avg(Buy_Signals) FILTER (WHERE Trade_Signal IN ('{L.BUY}', '{L.STRONG_BUY}')) AS buy_mean,
  max(Buy_Signals) FILTER (WHERE Trade_Signal IN ('{L.BUY}', '{L.STRONG_BUY}')) AS buy_max,
  count(*) FILTER (WHERE Trade_Signal IN ('{L.SELL}', '{L.STRONG_SELL}'))::BIGINT AS sell_bars,
  avg(Sell_Signals) FILTER (WHERE Trade_Signal IN ('{L.SELL}', '{L.STRONG_SELL}')) AS sell_mean,
  max(Sell_Signals) FILTER (WHERE Trade_Signal IN ('{L.SELL}', '{L.STRONG_SELL}')) AS sell_max
FROM scored)"""
    for table in ("bars_1d", "bars_1h", "bars_1m"))


def _score_by_set(rules) -> str:
    """Score text whose weights come from the columns of the joined weight-set row ``ws``."""
    expr = "0.0::DOUBLE"
    for column, label, key in rules:
        expr = f'({expr} + CASE WHEN scored.{column} = \'{label}\' THEN ws."{key}" ELSE 0.0::DOUBLE END)'
    return expr


_WEIGHT_KEYS = sorted({key for _, _, key in L.BUY_RULES + L.SELL_RULES})

# Every daily series row scored under each named weight set: per (set, key)
# the latest weight, pivoted to one row per set (missing keys weigh 0.0).
WEIGHTED = DAILY + """, current_weights AS (
  SELECT weight_set, weight_key, arg_max(weight, updated_at) AS weight FROM weight_sets GROUP BY ALL),
ws AS (SELECT weight_set, """ + ", ".join(
    f"coalesce(max(weight) FILTER (WHERE weight_key = '{k}'), 0.0)::DOUBLE AS \"{k}\"" for k in _WEIGHT_KEYS
) + f""" FROM current_weights GROUP BY weight_set),
wscored AS (
  SELECT ws.weight_set, scored.symbol, scored.datetime,
         {_score_by_set(L.BUY_RULES)} AS Buy_Signals, {_score_by_set(L.SELL_RULES)} AS Sell_Signals
  FROM scored CROSS JOIN ws),
wclassed AS (SELECT *, {_class(L.DEFAULT_MIN_SCORE)} AS Trade_Signal FROM wscored),
wstrength AS (SELECT *, {_STRENGTH} AS Signal_Strength FROM wclassed)
"""

CUSTOM_WEIGHT_SCORING = WEIGHTED + """SELECT weight_set, symbol, datetime, Buy_Signals, Sell_Signals,
  Trade_Signal, Signal_Strength FROM wstrength"""

WEIGHT_SET_COMPARISON = WEIGHTED + """, c AS (
  SELECT weight_set, Trade_Signal, count(*)::BIGINT AS bars FROM wstrength GROUP BY ALL)
SELECT weight_set, Trade_Signal, bars, 100.0::DOUBLE * bars / sum(bars) OVER (PARTITION BY weight_set) AS pct
FROM c"""

# Per symbol, what merging the daily run into signal_history would do; rows
# with a NULL key never match.
UPSERT_CHANGE_SUMMARY = DAILY + """, t AS (SELECT *, TRUE AS _t FROM signal_history),
s AS (SELECT *, TRUE AS _s FROM scored),
j AS (
  SELECT coalesce(t.symbol, s.symbol) AS symbol, t._t, s._s,
         (""" + " AND ".join(f"t.{c} IS NOT DISTINCT FROM s.{c}" for c in L.REPLACED_COLUMNS) + """) AS same
  FROM t FULL OUTER JOIN s ON t.symbol = s.symbol AND t.datetime = s.datetime)
SELECT symbol,
  count(*) FILTER (WHERE _t IS NULL)::BIGINT AS inserted,
  count(*) FILTER (WHERE _t AND _s AND NOT same)::BIGINT AS updated,
  count(*) FILTER (WHERE _t AND _s AND same)::BIGINT AS unchanged,
  count(*) FILTER (WHERE _s IS NULL)::BIGINT AS kept
FROM j GROUP BY symbol"""

# Audit of signal_history against the daily series keys; repeats are counted
# among non-NULL times only.
SIGNAL_HISTORY_AUDIT = f"""WITH keys AS (SELECT DISTINCT symbol, datetime FROM bars_1d WHERE datetime IS NOT NULL),
h AS (SELECT *, {_STRENGTH} AS expected FROM signal_history),
d AS (SELECT symbol, sum(n - 1)::BIGINT AS duplicate_rows FROM (
  SELECT symbol, datetime, count(*) AS n FROM signal_history WHERE datetime IS NOT NULL GROUP BY ALL)
  GROUP BY symbol),
p AS (
  SELECT h.symbol, count(*)::BIGINT AS rows,
    count(*) FILTER (WHERE k.symbol IS NULL)::BIGINT AS orphan_rows,
    count(*) FILTER (WHERE h.datetime IS NULL)::BIGINT AS null_time_rows,
    count(*) FILTER (WHERE h.Signal_Strength IS DISTINCT FROM h.expected)::BIGINT AS strength_mismatch
  FROM h LEFT JOIN keys k ON h.symbol = k.symbol AND h.datetime = k.datetime
  GROUP BY h.symbol)
SELECT p.symbol, rows, coalesce(duplicate_rows, 0)::BIGINT AS duplicate_rows, orphan_rows, null_time_rows,
  strength_mismatch
FROM p LEFT JOIN d ON p.symbol IS NOT DISTINCT FROM d.symbol"""


def _bar_time(text_time: bool) -> str:
    if not text_time:
        return "datetime"
    return ("CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') "
            "THEN try_strptime(replace(datetime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END")


_ALL_BAR_COLUMNS = ", ".join(L.BAR_COLUMNS)
_NAN_CELLS = " + ".join(f"CASE WHEN isnan({c}) THEN 1 ELSE 0 END" for c in L.BAR_NUMERIC_COLUMNS)

# Feed dirtiness per bar table and symbol: exact repeats are whole-row copies;
# superseded rows are the distinct timed rows beyond one per (symbol, bar time).
BAR_QUALITY_PROFILE = "\nUNION ALL\n".join(f"""SELECT * FROM (WITH b AS (
  SELECT *, {_bar_time(table == 'bars_1h')} AS bt FROM {table}),
base AS (
  SELECT symbol, count(*)::BIGINT AS rows, count(*) FILTER (WHERE bt IS NULL)::BIGINT AS null_time_rows,
    coalesce(sum({_NAN_CELLS}), 0)::BIGINT AS nan_cells,
    count(*) FILTER (WHERE close_price IS NULL)::BIGINT AS null_close_rows
  FROM b GROUP BY symbol),
rep AS (SELECT symbol, sum(n - 1) AS repeated_rows FROM (
  SELECT {_ALL_BAR_COLUMNS}, count(*) AS n FROM b GROUP BY {_ALL_BAR_COLUMNS}) GROUP BY symbol),
dr AS (SELECT DISTINCT {_ALL_BAR_COLUMNS}, bt FROM b WHERE bt IS NOT NULL),
sup AS (SELECT symbol, count(*) - count(DISTINCT bt) AS superseded_rows FROM dr GROUP BY symbol)
SELECT '{table}' AS table_name, base.symbol, rows, coalesce(repeated_rows, 0)::BIGINT AS repeated_rows,
  null_time_rows, coalesce(superseded_rows, 0)::BIGINT AS superseded_rows, nan_cells, null_close_rows
FROM base LEFT JOIN rep ON base.symbol IS NOT DISTINCT FROM rep.symbol
LEFT JOIN sup ON base.symbol IS NOT DISTINCT FROM sup.symbol)"""
    for table in ("bars_1d", "bars_1h", "bars_1m"))

# Rejected hourly rows with the first reason that applies: no bar time; not the
# current delivery (newest ingestion, then smallest time text); extra copies
# of the current delivery.
BAR_VALIDATION = f"""WITH b AS (SELECT *, {_bar_time(True)} AS bt FROM bars_1h),
r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, bt ORDER BY ingested_at DESC, datetime ASC) AS rn,
         first_value(ingested_at) OVER (PARTITION BY symbol, bt ORDER BY ingested_at DESC, datetime ASC) AS top_ingested,
         first_value(datetime) OVER (PARTITION BY symbol, bt ORDER BY ingested_at DESC, datetime ASC) AS top_text
  FROM b WHERE bt IS NOT NULL)
SELECT symbol, datetime, ingested_at, 'bad_time' AS reason FROM b WHERE bt IS NULL
UNION ALL
SELECT symbol, datetime, ingested_at,
  CASE WHEN ingested_at IS NOT DISTINCT FROM top_ingested AND datetime IS NOT DISTINCT FROM top_text
       THEN 'repeated' ELSE 'superseded' END AS reason
FROM r WHERE rn > 1"""

# The three periods' signal runs side by side, each period its own series.
ALL_PERIOD_SIGNAL_RUN = "\nUNION ALL\n".join(
    "SELECT * FROM (" + signals_sql(table, text_time=(table == "bars_1h"))
    + f"SELECT '{period}' AS period, {STORED} FROM scored)"
    for period, table in (("1d", "bars_1d"), ("1h", "bars_1h"), ("1m", "bars_1m")))

# Rows of the full daily run that differ from (or are missing in) the run over
# rows ingested before the cut-off.
LATE_BAR_CUTOFF = "2026-12-01 00:00:00"
LATE_BAR_RECOMPUTE = (
    "SELECT * FROM (" + DAILY + f"SELECT {STORED} FROM scored)\nEXCEPT\nSELECT * FROM ("
    + signals_sql(f"(SELECT * FROM bars_1d WHERE ingested_at < TIMESTAMP '{LATE_BAR_CUTOFF}')")
    + f"SELECT {STORED} FROM scored)")

# The characters with the Unicode White_Space property: tab, line feed, line
# tabulation, form feed, carriage return, space, next line, no-break space,
# ogham space mark, en quad through hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
_WHITE_SPACE = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Items of each watchlist's text: split at commas, stripped at both ends, empty ones dropped.
WATCHLIST_PARSE = f"""WITH p AS (
  SELECT watchlist_id, list_filter(list_transform(string_split(entries, ','),
           lambda x: regexp_replace(x, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')), lambda x: x <> '') AS items
  FROM watchlists WHERE entries IS NOT NULL)
SELECT watchlist_id, unnest(generate_series(1, len(items)))::INTEGER AS position, unnest(items) AS symbol
FROM p WHERE len(items) > 0"""

# Signals of the symbols each watchlist names, in its market.
_REQUESTS = "SELECT DISTINCT watchlist_id, symbol FROM (" + WATCHLIST_PARSE + ")"
WATCHLIST_SIGNAL_RUN = "\nUNION ALL\n".join(
    "SELECT * FROM (" + signals_sql(table, text_time=(table == "bars_1h"))
    + f"SELECT r.watchlist_id, {', '.join('s.' + c for c in L.STORED_COLUMNS)} FROM scored s "
    f"JOIN ({_REQUESTS}) r ON r.symbol = s.symbol JOIN watchlists w ON w.watchlist_id = r.watchlist_id "
    f"WHERE w.period = '{period}' AND (w.market IS NULL OR w.market = s.market))"
    for period, table in (("1d", "bars_1d"), ("1h", "bars_1h"), ("1m", "bars_1m")))
