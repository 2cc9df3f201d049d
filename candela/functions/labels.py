"""Column names, label texts and default weights of the signal engine.

The label strings are the output contract of the stored signal table and of
the CSV exports, so they live here, once, exactly as they are written out.
"""

from __future__ import annotations

# Bar table columns: key, order and the indicator inputs the rules read.
SYMBOL = "symbol"
MARKET = "market"
DATETIME = "datetime"
INGESTED_AT = "ingested_at"

BAR_PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price", "volume"]
BAR_INDICATOR_COLUMNS = [
    "ma5", "ma20", "bb_upper", "bb_lower", "dif", "macd", "rsi_14",
    "k_value", "d_value", "ema12", "ema26", "cci", "willr", "mom",
]
# All numeric bar columns, in table order.
BAR_NUMERIC_COLUMNS = BAR_PRICE_COLUMNS + BAR_INDICATOR_COLUMNS
# All bar columns, in table order.
BAR_COLUMNS = [SYMBOL, MARKET, DATETIME] + BAR_NUMERIC_COLUMNS + [INGESTED_AT]
# The inputs the 14 rules actually read.
RULE_INPUT_COLUMNS = ["close_price", "volume"] + BAR_INDICATOR_COLUMNS

# Label column names, in rule order (the order of the wide CSV export).
MA_CROSS = "MA_Cross"
BB_SIGNAL = "BB_Signal"
MACD_CROSS = "MACD_Cross"
TREND = "Trend"
MACD_DIV = "MACD_Div"
ANOMALY = "Anomaly"
RSI_SIGNAL = "RSI_Signal"
KD_SIGNAL = "KD_Signal"
SR_SIGNAL = "SR_Signal"
VOLUME_ANOMALY = "Volume_Anomaly"
EMA_CROSS = "EMA_Cross"
CCI_SIGNAL = "CCI_Signal"
WILLR_SIGNAL = "WILLR_Signal"
MOM_SIGNAL = "MOM_Signal"

LABEL_COLUMNS_RULE_ORDER = [
    MA_CROSS, BB_SIGNAL, MACD_CROSS, TREND, MACD_DIV, ANOMALY, RSI_SIGNAL,
    KD_SIGNAL, SR_SIGNAL, VOLUME_ANOMALY, EMA_CROSS, CCI_SIGNAL, WILLR_SIGNAL, MOM_SIGNAL,
]
# The same 14 columns in the order of the stored signal table.
LABEL_COLUMNS_STORED_ORDER = [
    MA_CROSS, BB_SIGNAL, MACD_CROSS, TREND, MACD_DIV, RSI_SIGNAL, KD_SIGNAL,
    SR_SIGNAL, VOLUME_ANOMALY, EMA_CROSS, CCI_SIGNAL, WILLR_SIGNAL, MOM_SIGNAL, ANOMALY,
]

BUY_SIGNALS = "Buy_Signals"
SELL_SIGNALS = "Sell_Signals"
TRADE_SIGNAL = "Trade_Signal"
SIGNAL_STRENGTH = "Signal_Strength"
SIGNAL_ID = "id"

# The stored signal table: id, then these 21 columns in this order.
STORED_COLUMNS = [
    DATETIME, SYMBOL, "close_price", TRADE_SIGNAL, SIGNAL_STRENGTH, BUY_SIGNALS, SELL_SIGNALS,
] + LABEL_COLUMNS_STORED_ORDER
# The 19 columns an upsert replaces on a matched row.
REPLACED_COLUMNS = [c for c in STORED_COLUMNS if c not in (DATETIME, SYMBOL)]

# Label texts, per rule. "No signal" is always the empty string, never NULL.
NO_SIGNAL = ""

MA_BREAK_BELOW = "跌破MA20"
MA_BREAK_ABOVE = "突破MA20"

BB_BELOW_LOWER = "突破下軌"
BB_ABOVE_UPPER = "突破上軌"

MACD_DEATH_CROSS = "死亡交叉"
MACD_GOLDEN_CROSS = "黃金交叉"

TREND_BULLISH = "偏多"
TREND_BEARISH = "偏空"

DIV_TOP = "頂背離"
DIV_BOTTOM = "底背離"

ANOMALY_LABEL = "Anomaly"

RSI_NEAR_OVERSOLD = "接近超賣"
RSI_NEAR_OVERBOUGHT = "接近超買"
RSI_OVERSOLD = "超賣"
RSI_OVERBOUGHT = "超買"

KD_OVERSOLD = "KD超賣"
KD_OVERBOUGHT = "KD超買"
KD_CROSS_DOWN = "K下穿D"
KD_CROSS_UP = "K上穿D"

SR_NEAR_SUPPORT = "接近支撐位"
SR_NEAR_RESISTANCE = "接近壓力位"

VOLUME_SPIKE = "量能異常"

EMA_DEATH_CROSS = "EMA死亡交叉"
EMA_GOLDEN_CROSS = "EMA黃金交叉"

CCI_CROSS_DOWN = "CCI下穿零軸"
CCI_CROSS_UP = "CCI上穿零軸"
CCI_OVERSOLD = "CCI超賣"
CCI_OVERBOUGHT = "CCI超買"

WILLR_OVERSOLD = "WILLR超賣"
WILLR_OVERBOUGHT = "WILLR超買"

MOM_TURN_NEGATIVE = "動量轉負"
MOM_TURN_POSITIVE = "動量轉正"

# Trade classes and the strength-text prefixes and suffix.
STRONG_SELL = "強烈賣出"
SELL = "賣出"
STRONG_BUY = "強烈買入"
BUY = "買入"
BUY_CLASSES = [BUY, STRONG_BUY]
SELL_CLASSES = [SELL, STRONG_SELL]
TRADE_CLASSES = [BUY, STRONG_BUY, SELL, STRONG_SELL]
BULL_PREFIX = "多頭"
BEAR_PREFIX = "空頭"
SCORE_SUFFIX = "分"

# Default score weights, by weight key.
DEFAULT_WEIGHTS = {
    "MACD_Div": 2.0,
    "MA_Cross": 1.5,
    "MACD_Cross": 1.4,
    "EMA_Cross": 1.3,
    "RSI_Oversold": 1.2,
    "BB_Break": 1.0,
    "KD_Cross": 1.0,
    "CCI": 0.9,
    "WILLR": 0.8,
    "Volume": 0.7,
    "MOM": 0.6,
    "Trend": 0.5,
    "RSI_Near": 0.4,
}

# Buy-side scoring rules in addition order: (label column, label text, weight key).
BUY_RULES = [
    (MA_CROSS, MA_BREAK_ABOVE, "MA_Cross"),
    (MACD_CROSS, MACD_GOLDEN_CROSS, "MACD_Cross"),
    (EMA_CROSS, EMA_GOLDEN_CROSS, "EMA_Cross"),
    (KD_SIGNAL, KD_CROSS_UP, "KD_Cross"),
    (RSI_SIGNAL, RSI_OVERSOLD, "RSI_Oversold"),
    (RSI_SIGNAL, RSI_NEAR_OVERSOLD, "RSI_Near"),
    (BB_SIGNAL, BB_BELOW_LOWER, "BB_Break"),
    (MACD_DIV, DIV_BOTTOM, "MACD_Div"),
    (TREND, TREND_BULLISH, "Trend"),
    (VOLUME_ANOMALY, VOLUME_SPIKE, "Volume"),
    (CCI_SIGNAL, CCI_OVERSOLD, "CCI"),
    (CCI_SIGNAL, CCI_CROSS_UP, "CCI"),
    (WILLR_SIGNAL, WILLR_OVERSOLD, "WILLR"),
    (MOM_SIGNAL, MOM_TURN_POSITIVE, "MOM"),
    (KD_SIGNAL, KD_OVERSOLD, "KD_Cross"),
]
# Sell-side scoring rules in addition order.
SELL_RULES = [
    (MA_CROSS, MA_BREAK_BELOW, "MA_Cross"),
    (MACD_CROSS, MACD_DEATH_CROSS, "MACD_Cross"),
    (EMA_CROSS, EMA_DEATH_CROSS, "EMA_Cross"),
    (KD_SIGNAL, KD_CROSS_DOWN, "KD_Cross"),
    (RSI_SIGNAL, RSI_OVERBOUGHT, "RSI_Oversold"),
    (RSI_SIGNAL, RSI_NEAR_OVERBOUGHT, "RSI_Near"),
    (BB_SIGNAL, BB_ABOVE_UPPER, "BB_Break"),
    (MACD_DIV, DIV_TOP, "MACD_Div"),
    (TREND, TREND_BEARISH, "Trend"),
    (KD_SIGNAL, KD_OVERBOUGHT, "KD_Cross"),
    (CCI_SIGNAL, CCI_OVERBOUGHT, "CCI"),
    (CCI_SIGNAL, CCI_CROSS_DOWN, "CCI"),
    (WILLR_SIGNAL, WILLR_OVERBOUGHT, "WILLR"),
    (MOM_SIGNAL, MOM_TURN_NEGATIVE, "MOM"),
]

DEFAULT_MIN_SCORE = 3.0

# Periods and their bar tables.
PERIOD_TABLES = {"1d": "bars_1d", "1h": "bars_1h", "1m": "bars_1m"}

# The series name of rows that name no symbol.
UNKNOWN_SYMBOL = "Unknown"
