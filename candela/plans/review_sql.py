"""Reference SQL (DuckDB dialect) for the jobs that review bars and signals."""

from __future__ import annotations

from candela.functions import labels as L
from candela.operators.patterns import TURN_PATTERNS
from candela.plans.outcome_sql import _FORWARD
from candela.plans.reference_sql import DAILY, WEIGHTED, _series, signals_sql

_NUMBERED = DAILY + ", n AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY datetime) AS i FROM scored)\n"


def _pattern(name: str, steps: tuple[tuple[str, str], ...], within: int) -> str:
    tables = "".join(
        f" JOIN n t{k} ON t{k}.symbol = t0.symbol AND t{k}.i BETWEEN t{k - 1}.i + 1 AND t{k - 1}.i + {within} AND t{k}.{c} = '{label}'"
        for k, (c, label) in enumerate(steps) if k)
    last = f"t{len(steps) - 1}"
    return f"""SELECT '{name}' AS pattern, t0.symbol, {last}.datetime, max(t0.datetime) AS started_at, ({last}.i - max(t0.i) + 1)::BIGINT AS bars
FROM n t0{tables} WHERE t0.{steps[0][0]} = '{steps[0][1]}' GROUP BY t0.symbol, {last}.datetime, {last}.i"""


SIGNAL_PATTERN_SEARCH = _NUMBERED + "\nUNION ALL\n".join(_pattern(p.name, p.steps, p.within) for p in TURN_PATTERNS)

PRICE_ERROR_SCREEN = "WITH s AS (" + _series("bars_1m") + """),
n AS (SELECT symbol, datetime, close_price, row_number() OVER (PARTITION BY symbol ORDER BY datetime) AS i FROM s WHERE close_price IS NOT NULL),
j AS (SELECT a.symbol, a.datetime, a.close_price, b.close_price AS near FROM n a JOIN n b ON a.symbol = b.symbol AND b.i BETWEEN a.i - 10 AND a.i + 10),
m AS (SELECT symbol, datetime, median(near) AS typical FROM j GROUP BY ALL),
d AS (SELECT j.symbol, j.datetime, j.close_price, typical, median(abs(near - typical)) AS spread FROM j JOIN m USING (symbol, datetime) GROUP BY ALL)
SELECT symbol, datetime, close_price, typical AS typical_close, (close_price - typical) / (1.4826::DOUBLE * spread) AS score
FROM d WHERE spread > 0 AND abs((close_price - typical) / (1.4826::DOUBLE * spread)) > 3"""

MISSING_DAILY_BARS = "WITH s AS (" + _series("bars_1d") + """),
c AS (SELECT market, d, row_number() OVER (PARTITION BY market ORDER BY d) AS i FROM (SELECT DISTINCT market, datetime::DATE AS d FROM s)),
x AS (SELECT DISTINCT market, symbol, datetime::DATE AS d FROM s),
g AS (SELECT x.market, x.symbol, c.i, lag(c.i) OVER (PARTITION BY x.market, x.symbol ORDER BY c.i) AS p FROM x JOIN c USING (market, d))
SELECT g.market, g.symbol, a.d AS first_day, b.d AS last_day, (g.i - g.p - 1)::BIGINT AS missing_days
FROM g JOIN c a ON a.market = g.market AND a.i = g.p + 1 JOIN c b ON b.market = g.market AND b.i = g.i - 1 WHERE g.i > g.p + 1"""

BARS_OUTSIDE_LISTING = "WITH s AS (" + _series("bars_1d") + """)
SELECT market, symbol, datetime, EXISTS (SELECT 1 FROM instruments i WHERE i.symbol = s.symbol AND i.market = s.market) AS known
FROM s WHERE NOT EXISTS (SELECT 1 FROM instruments i WHERE i.symbol = s.symbol AND i.market = s.market
  AND coalesce(i.listed_on <= s.datetime::DATE, TRUE) AND coalesce(i.delisted_on >= s.datetime::DATE, TRUE))"""

# The best never falling fit at a score is the largest, over all starts up to it, of the smallest mean over all ends from it on.
SCORE_CALIBRATION = _FORWARD + """, r AS (
  SELECT 'buy' AS side, round(Buy_Signals, 1) AS score, gain > 0 AS hit FROM g WHERE horizon = 5
  UNION ALL SELECT 'sell', round(Sell_Signals, 1), gain < 0 FROM g WHERE horizon = 5),
h AS (SELECT side, score, count(*)::BIGINT AS bars, sum(hit::INTEGER)::BIGINT AS hits FROM r GROUP BY ALL),
m AS (SELECT a.side, a.score AS low, b.score AS high, sum(c.hits) / sum(c.bars) AS mean
  FROM h a JOIN h b ON a.side = b.side AND a.score <= b.score JOIN h c ON c.side = a.side AND c.score BETWEEN a.score AND b.score GROUP BY ALL),
fit AS (SELECT side, score, max(least_mean) AS probability FROM (
  SELECT h.side, h.score, m.low, min(m.mean) AS least_mean FROM h JOIN m ON h.side = m.side AND h.score BETWEEN m.low AND m.high GROUP BY ALL) GROUP BY ALL)
SELECT side, score, bars, hits, hits / bars AS hit_share, probability FROM h JOIN fit USING (side, score)"""

WALK_FORWARD_WEIGHTS = WEIGHTED + f""", o AS (
  SELECT symbol, datetime, close_price, lead(close_price, 5) OVER w AS later, lead(datetime, 5) OVER w AS later_at
  FROM scored WINDOW w AS (PARTITION BY symbol ORDER BY datetime)),
g AS (SELECT weight_set, year(datetime) AS y, year(later_at) AS z,
    (later / close_price - 1) * CASE WHEN w.Trade_Signal IN ('{L.SELL}', '{L.STRONG_SELL}') THEN -1 ELSE 1 END AS gain
  FROM wclassed w JOIN o USING (symbol, datetime) WHERE later > 0 AND o.close_price > 0 AND w.Trade_Signal <> ''),
t AS (SELECT years.y AS year, s.weight_set,
    (SELECT count(*) FROM g WHERE g.weight_set = s.weight_set AND z < years.y)::BIGINT AS past_signals,
    (SELECT avg(gain) FROM g WHERE g.weight_set = s.weight_set AND z < years.y) AS past_gain,
    (SELECT count(*) FROM g WHERE g.weight_set = s.weight_set AND g.y = years.y)::BIGINT AS signals,
    (SELECT avg(gain) FROM g WHERE g.weight_set = s.weight_set AND g.y = years.y) AS mean_gain
  FROM (SELECT DISTINCT year(datetime) AS y FROM scored) years, (SELECT DISTINCT weight_set FROM weight_sets) s),
b AS (SELECT year, max(past_gain) AS top FROM t GROUP BY year),
c AS (SELECT year, min(weight_set) AS best FROM t JOIN b USING (year) WHERE past_gain >= top - 1e-9 GROUP BY year)
SELECT t.year::INTEGER AS year, weight_set, past_signals, past_gain, coalesce(weight_set = best, FALSE) AS chosen, signals, mean_gain
FROM t LEFT JOIN c USING (year)"""

SIGNAL_MIX_TOTALS = DAILY + ", r AS (SELECT *, date_trunc('month', datetime)::DATE AS month FROM scored)\n" + "\nUNION ALL\n".join(
    f"""SELECT *, 100.0::DOUBLE * bars / sum(bars) OVER (PARTITION BY market, symbol, month) AS pct FROM (
  SELECT '{level}' AS level, {market} AS market, {symbol} AS symbol, {month} AS month, Trade_Signal, count(*)::BIGINT AS bars FROM r GROUP BY ALL)"""
    for level, market, symbol, month in (
        ("all", "NULL", "NULL", "NULL::DATE"), ("month", "NULL", "NULL", "month"), ("market", "market", "NULL", "NULL::DATE"),
        ("market_month", "market", "NULL", "month"), ("symbol", "market", "symbol", "NULL::DATE"), ("symbol_month", "market", "symbol", "month")))

_RULES = {
    "pullback": "close_price < ma20 * 0.95 AND rsi_14 < 35",
    "breakout": f"BB_Signal = '{L.BB_ABOVE_UPPER}' AND Volume_Anomaly = '{L.VOLUME_SPIKE}'",
    "turn": f"rsi_14 < 40 AND (MACD_Cross = '{L.MACD_GOLDEN_CROSS}' OR KD_Signal = '{L.KD_CROSS_UP}')",
}
TEXT_RULE_SCREEN = DAILY + "\nUNION ALL\n".join(
    [f"SELECT '{name}' AS rule_name, TRUE AS valid, count(*)::BIGINT AS bars, count(DISTINCT symbol)::BIGINT AS symbols, max(datetime) AS last_match FROM scored WHERE {rule}"
     for name, rule in _RULES.items()]
    + [f"SELECT '{name}', FALSE, NULL, NULL, NULL" for name in ("typo", "unclosed", "no_condition")])

# Exact values that a report from sketches has to come close to.
EXACT_RANGE_SCORES = signals_sql("bars_1m") + """, m AS (SELECT DISTINCT date_trunc('month', datetime)::DATE AS month FROM scored)
SELECT month, symbol, Trade_Signal, Buy_Signals, Sell_Signals FROM m JOIN scored
ON datetime >= month - INTERVAL 2 MONTH AND datetime < month + INTERVAL 1 MONTH"""
