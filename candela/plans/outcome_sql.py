"""Reference SQL (DuckDB dialect) for the jobs that judge signals and build bars."""

from __future__ import annotations

from candela.functions import labels as L
from candela.plans.reference_sql import DAILY, _series, signals_sql

_LABELS = [*L.LABEL_COLUMNS_RULE_ORDER, L.TRADE_SIGNAL]
_BUYS = f"('{L.BUY}', '{L.STRONG_BUY}')"
_SELLS = f"('{L.SELL}', '{L.STRONG_SELL}')"

# Every daily row with its return after h bars.
_FORWARD = DAILY + ", f AS (\n" + "\nUNION ALL\n".join(
    f"SELECT *, {h} AS horizon, lead(close_price, {h}) OVER (PARTITION BY symbol ORDER BY datetime) AS later FROM scored"
    for h in (1, 5, 20)) + """),
g AS (SELECT *, later / close_price - 1 AS gain FROM f WHERE later > 0 AND close_price > 0)
"""

LABEL_FORWARD_RETURNS = _FORWARD + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS label_column, {c} AS label, horizon, count(*)::BIGINT AS bars, avg(gain) AS mean_return,
  avg((gain > 0)::INTEGER) AS up_share FROM g GROUP BY {c}, horizon""" for c in _LABELS)

# The rows that the weights are fitted to: labels and the return after five bars.
FIVE_BAR_RETURNS = _FORWARD + f"SELECT gain, {', '.join(_LABELS)} FROM g WHERE horizon = 5"

SIGNAL_BACKTEST = DAILY + f""", s AS (
  SELECT symbol, datetime, CASE WHEN Trade_Signal IN {_BUYS} THEN 'b' ELSE 's' END AS side
  FROM scored WHERE Trade_Signal <> ''),
t AS (SELECT * FROM s QUALIFY side <> coalesce(lag(side) OVER (PARTITION BY symbol ORDER BY datetime), 's')),
o AS (SELECT t.symbol, t.datetime, side, min(x.datetime) AS done_at, arg_min(x.open_price, x.datetime) AS price
  FROM t LEFT JOIN scored x ON x.symbol = t.symbol AND x.datetime > t.datetime AND x.open_price > 0
  GROUP BY ALL),
p AS (SELECT *, lead(datetime) OVER w AS sold, lead(done_at) OVER w AS exit_at, lead(price) OVER w AS exit_price
  FROM o WINDOW w AS (PARTITION BY symbol ORDER BY datetime))
SELECT symbol, datetime AS buy_signal_at, done_at AS entry_at, price AS entry_price, sold AS sell_signal_at,
  exit_at, exit_price, exit_price / price - 1 AS trade_return
FROM p WHERE side = 'b' AND done_at IS NOT NULL"""

SIGNAL_FILLS = signals_sql("bars_1m") + """, n AS (
  SELECT *, min(CASE WHEN open_price > 0 THEN datetime END) OVER (PARTITION BY symbol ORDER BY datetime ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS at
  FROM scored)
SELECT n.symbol, n.datetime, n.Trade_Signal, n.at AS fill_at, b.open_price AS fill_price
FROM n LEFT JOIN scored b ON b.symbol = n.symbol AND b.datetime = n.at WHERE n.Trade_Signal <> ''"""

DAILY_TREND_CONFIRMATION = (
    "WITH h AS (" + signals_sql("bars_1h", text_time=True)
    + "SELECT symbol, datetime, Trade_Signal FROM scored WHERE Trade_Signal <> ''),\nd AS (" + DAILY
    + f"""SELECT symbol, datetime, Trend, Trade_Signal FROM scored)
SELECT h.symbol, h.datetime, h.Trade_Signal, max(d.datetime) AS daily_datetime,
  arg_max(d.Trend, d.datetime) AS daily_trend, arg_max(d.Trade_Signal, d.datetime) AS daily_signal,
  CASE WHEN max(d.datetime) IS NOT NULL THEN
    (h.Trade_Signal IN {_BUYS} AND arg_max(d.Trend, d.datetime) = '{L.TREND_BULLISH}')
    OR (h.Trade_Signal IN {_SELLS} AND arg_max(d.Trend, d.datetime) = '{L.TREND_BEARISH}') END AS agrees
FROM h LEFT JOIN d ON d.symbol = h.symbol AND d.datetime::DATE < h.datetime::DATE
GROUP BY h.symbol, h.datetime, h.Trade_Signal""")

MINUTE_BAR_ROLLUP = "WITH m AS (" + _series("bars_1m") + ")\n" + "\nUNION ALL\n".join(
    f"""SELECT '{period}' AS period, symbol, date_trunc('{unit}', datetime)::TIMESTAMP AS start,
  arg_min(open_price, datetime) FILTER (open_price IS NOT NULL), max(high_price), min(low_price),
  arg_max(close_price, datetime) FILTER (close_price IS NOT NULL), sum(volume), count(*)::BIGINT
FROM m GROUP BY symbol, start""" for period, unit in (("1h", "hour"), ("1d", "day")))

# Each open trade on each of its rows, valued at the last price so far.
PORTFOLIO_EQUITY = "WITH trades AS (" + SIGNAL_BACKTEST + "),\nrows AS (" + DAILY + """SELECT symbol, datetime, close_price FROM scored),
v AS (SELECT t.symbol, t.buy_signal_at, r.datetime, t.entry_price,
    CASE WHEN r.datetime = t.exit_at THEN t.exit_price WHEN r.close_price > 0 THEN r.close_price END AS price
  FROM trades t JOIN rows r ON r.symbol = t.symbol AND r.datetime >= t.entry_at AND (t.exit_at IS NULL OR r.datetime <= t.exit_at)),
f AS (SELECT *, coalesce(last_value(price IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), entry_price) AS value
  FROM v WINDOW w AS (PARTITION BY symbol, buy_signal_at ORDER BY datetime)),
g AS (SELECT datetime, value / coalesce(lag(value) OVER (PARTITION BY symbol, buy_signal_at ORDER BY datetime), entry_price) - 1 AS gain FROM f),
d AS (SELECT r.datetime, count(gain)::BIGINT AS open_trades, coalesce(avg(gain), 0) AS day_return
  FROM (SELECT DISTINCT datetime FROM rows) r LEFT JOIN g USING (datetime) GROUP BY r.datetime),
e AS (SELECT *, product(1 + day_return) OVER (ORDER BY datetime) AS equity FROM d)
SELECT *, 1 - equity / greatest(1, max(equity) OVER (ORDER BY datetime)) AS drawdown FROM e"""
