"""The 14 signal rules: one label column each, from indicator columns of a series.

Every rule is a built-in column expression over one window spec ``w``
(partitioned by series, ordered by bar time, offsets in rows). No rule reads
another rule's output, so all 14 share one projection and one sort.

Conventions shared by all rules:

* a label is the text of the first case that holds, else ``''``, never NULL;
* a NULL operand makes a comparison NULL, which is not a match;
* crosses compare with the previous row of the same series, whatever the
  time gap, and never fire on a series' first row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.functions.exprs import crossed_down, crossed_up, first_match
from candela.operators.series import filled_name


@dataclass(frozen=True)
class RuleParams:
    """Tunable thresholds and input columns of the rules; the defaults are the standard rule set."""

    divergence_lookback: int = 10
    anomaly_window: int = 20
    anomaly_threshold: float = 3.0
    fill_closes: bool = True
    rsi_overbought: float = 70.0
    rsi_oversold: float = 30.0
    rsi_near: float = 5.0
    kd_overbought: float = 80.0
    kd_oversold: float = 20.0
    sr_support_factor: float = 1.02
    sr_resistance_factor: float = 0.98
    volume_window: int = 20
    volume_threshold: float = 1.5
    cci_overbought: float = 100.0
    cci_oversold: float = -100.0
    willr_overbought: float = -20.0
    willr_oversold: float = -80.0
    # Columns that hold the indicators.
    ma_short_column: str = "ma5"
    ma_long_column: str = "ma20"
    upper_band_column: str = "bb_upper"
    lower_band_column: str = "bb_lower"
    dif_column: str = "dif"
    macd_column: str = "macd"
    ema_short_column: str = "ema12"
    ema_long_column: str = "ema26"
    rsi_column: str = "rsi_14"
    k_column: str = "k_value"
    d_column: str = "d_value"
    cci_column: str = "cci"
    willr_column: str = "willr"
    momentum_column: str = "mom"

    @property
    def lookback_rows(self) -> int:
        """How many earlier bars the deepest rule needs (the halo size)."""
        return max(1, self.divergence_lookback, self.anomaly_window, self.volume_window - 1)


DEFAULT_PARAMS = RuleParams()


def ma_cross(w: WindowSpec, p: RuleParams = DEFAULT_PARAMS) -> Column:
    return first_match([
        (crossed_down(p.ma_short_column, p.ma_long_column, w), L.MA_BREAK_BELOW),
        (crossed_up(p.ma_short_column, p.ma_long_column, w), L.MA_BREAK_ABOVE),
    ])


def bollinger_break(w: WindowSpec | None = None, p: RuleParams = DEFAULT_PARAMS) -> Column:
    close = F.col("close_price")
    return first_match([
        (close < F.col(p.lower_band_column), L.BB_BELOW_LOWER),
        (close > F.col(p.upper_band_column), L.BB_ABOVE_UPPER),
    ])


def macd_cross(w: WindowSpec, p: RuleParams = DEFAULT_PARAMS) -> Column:
    return first_match([
        (crossed_down(p.dif_column, p.macd_column, w), L.MACD_DEATH_CROSS),
        (crossed_up(p.dif_column, p.macd_column, w), L.MACD_GOLDEN_CROSS),
    ])


def trend(w: WindowSpec | None = None, p: RuleParams = DEFAULT_PARAMS) -> Column:
    # Equal, NULL or NaN inputs all count as bearish: this label is never ''.
    above = F.col("close_price") > F.col(p.ma_long_column)
    return first_match([(above, L.TREND_BULLISH)], default=L.TREND_BEARISH)


def macd_divergence(w: WindowSpec, p: RuleParams = DEFAULT_PARAMS) -> Column:
    n = p.divergence_lookback
    prior = w.rowsBetween(-n, -1)
    close, dif = F.col("close_price"), F.col(p.dif_column)
    full = (F.count(close).over(prior) == n) & (F.count(dif).over(prior) == n)
    return first_match([
        (full & (close > F.max(close).over(prior)) & (dif < F.max(dif).over(prior)), L.DIV_TOP),
        (full & (close < F.min(close).over(prior)) & (dif > F.min(dif).over(prior)), L.DIV_BOTTOM),
    ])


def return_anomaly(w: WindowSpec, p: RuleParams = DEFAULT_PARAMS) -> Column:
    """Z-score of the one-bar return against the last ``anomaly_window`` returns.

    Closes are carried forward first (``close_price_filled``); a return is NULL
    on the first bar or after a NULL or zero close. Windows short of returns,
    zero deviation and undefined or infinite scores all count as z = 0.
    """
    n = p.anomaly_window
    close = F.col(filled_name("close_price")) if p.fill_closes else F.col("close_price")
    prev = F.lag(close, 1).over(w)
    ret = F.when(prev != 0, close / prev - 1)
    last_n = w.rowsBetween(-(n - 1), 0)
    # ret is evaluated once per window function; Spark shares the common input projection.
    z = F.try_divide(ret - F.avg(ret).over(last_n), F.stddev_samp(ret).over(last_n))
    z = F.when(F.count(ret).over(last_n) == n, z)
    z = F.when(F.abs(z) < F.lit(float("inf")), z)  # NaN sorts above infinity
    return first_match([(F.abs(F.coalesce(z, F.lit(0.0))) > F.lit(p.anomaly_threshold), L.ANOMALY_LABEL)])


def rsi_zone(w: WindowSpec | None = None, p: RuleParams = DEFAULT_PARAMS) -> Column:
    r = F.col(p.rsi_column)
    ob, os_, near = p.rsi_overbought, p.rsi_oversold, p.rsi_near
    return first_match([
        ((r > os_) & (r <= os_ + near), L.RSI_NEAR_OVERSOLD),
        ((r < ob) & (r >= ob - near), L.RSI_NEAR_OVERBOUGHT),
        (r <= os_, L.RSI_OVERSOLD),
        (r >= ob, L.RSI_OVERBOUGHT),
    ])


def kd_signal(w: WindowSpec, p: RuleParams = DEFAULT_PARAMS) -> Column:
    k, d = F.col(p.k_column), F.col(p.d_column)
    # Zones come first: inside a zone a cross is not reported.
    return first_match([
        ((k < p.kd_oversold) & (d < p.kd_oversold), L.KD_OVERSOLD),
        ((k > p.kd_overbought) & (d > p.kd_overbought), L.KD_OVERBOUGHT),
        (crossed_down(p.k_column, p.d_column, w), L.KD_CROSS_DOWN),
        (crossed_up(p.k_column, p.d_column, w), L.KD_CROSS_UP),
    ])


def support_resistance(w: WindowSpec | None = None, p: RuleParams = DEFAULT_PARAMS) -> Column:
    close = F.col("close_price")
    # Support is tested first, so it wins when narrow bands make both true.
    return first_match([
        (close <= F.col(p.lower_band_column) * p.sr_support_factor, L.SR_NEAR_SUPPORT),
        (close >= F.col(p.upper_band_column) * p.sr_resistance_factor, L.SR_NEAR_RESISTANCE),
    ])


def volume_spike(w: WindowSpec, p: RuleParams = DEFAULT_PARAMS) -> Column:
    vol = F.col("volume")
    mean = F.avg(vol).over(w.rowsBetween(-(p.volume_window - 1), 0))
    return first_match([(vol > mean * p.volume_threshold, L.VOLUME_SPIKE)])


def ema_cross(w: WindowSpec, p: RuleParams = DEFAULT_PARAMS) -> Column:
    return first_match([
        (crossed_down(p.ema_short_column, p.ema_long_column, w), L.EMA_DEATH_CROSS),
        (crossed_up(p.ema_short_column, p.ema_long_column, w), L.EMA_GOLDEN_CROSS),
    ])


def cci_signal(w: WindowSpec, p: RuleParams = DEFAULT_PARAMS) -> Column:
    c = F.col(p.cci_column)
    # Zero-line crosses come first: a cross hides the zone on that bar.
    return first_match([
        (crossed_down(p.cci_column, 0.0, w), L.CCI_CROSS_DOWN),
        (crossed_up(p.cci_column, 0.0, w), L.CCI_CROSS_UP),
        (c <= p.cci_oversold, L.CCI_OVERSOLD),
        (c >= p.cci_overbought, L.CCI_OVERBOUGHT),
    ])


def willr_zone(w: WindowSpec | None = None, p: RuleParams = DEFAULT_PARAMS) -> Column:
    r = F.col(p.willr_column)
    return first_match([
        (r <= p.willr_oversold, L.WILLR_OVERSOLD),
        (r >= p.willr_overbought, L.WILLR_OVERBOUGHT),
    ])


def momentum_turn(w: WindowSpec, p: RuleParams = DEFAULT_PARAMS) -> Column:
    return first_match([
        (crossed_down(p.momentum_column, 0.0, w), L.MOM_TURN_NEGATIVE),
        (crossed_up(p.momentum_column, 0.0, w), L.MOM_TURN_POSITIVE),
    ])


def rule_columns(w: WindowSpec, p: RuleParams = DEFAULT_PARAMS) -> dict[str, Column]:
    """All 14 label columns, in rule order."""
    return {
        L.MA_CROSS: ma_cross(w, p),
        L.BB_SIGNAL: bollinger_break(w, p),
        L.MACD_CROSS: macd_cross(w, p),
        L.TREND: trend(w, p),
        L.MACD_DIV: macd_divergence(w, p),
        L.ANOMALY: return_anomaly(w, p),
        L.RSI_SIGNAL: rsi_zone(w, p),
        L.KD_SIGNAL: kd_signal(w, p),
        L.SR_SIGNAL: support_resistance(w, p),
        L.VOLUME_ANOMALY: volume_spike(w, p),
        L.EMA_CROSS: ema_cross(w, p),
        L.CCI_SIGNAL: cci_signal(w, p),
        L.WILLR_SIGNAL: willr_zone(w, p),
        L.MOM_SIGNAL: momentum_turn(w, p),
    }


def add_labels(df: DataFrame, w: WindowSpec, p: RuleParams = DEFAULT_PARAMS,
               only: list[str] | None = None) -> DataFrame:
    """Add the label columns (all 14, or those named in ``only``) in one projection."""
    cols = rule_columns(w, p)
    if only is not None:
        cols = {name: cols[name] for name in only}
    return df.withColumns(cols)
