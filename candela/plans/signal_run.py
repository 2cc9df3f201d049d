"""The signal pipeline: bars -> clean series -> 14 labels -> scores and classes.

The whole pipeline is one lazy plan: a scan reading only the needed columns,
one exchange by ``(symbol, slice)`` feeding both the dedup of deliveries and
the windows, one sort, the window operators of the rules and a projection for the scores. It
can feed several sinks and reports; callers that do so write it once (a
staged table) instead of recomputing it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.operators.rules import DEFAULT_PARAMS, RuleParams, add_labels
from candela.operators.scoring import ExtraRule, add_scores
from candela.operators.series import DEFAULT_CHUNK_DAYS, windowed_over_chunks
from candela.sources.bars import bar_series

AUTO = "auto"


def resolve_chunk_days(period: str, chunk_days: int | str | None) -> int | None:
    """Slice length for a series: the one asked for, or the period's usual one."""
    return DEFAULT_CHUNK_DAYS.get(period, DEFAULT_CHUNK_DAYS["1m"]) if chunk_days == AUTO else chunk_days


def clean_series(bars: DataFrame, period: str = "1d", columns: list[str] | None = None, *,
                 key: Sequence[str] = (L.SYMBOL,), chunk_days: int | str | None = AUTO) -> DataFrame:
    """The clean series of ``bars``, deduplicated where its windows will need it.

    The dedup is planned on the ``(key, slice)`` partitioning of the windows, so the bars
    are shuffled once for both. ``chunk_days=None`` plans whole series instead.
    """
    return bar_series(bars, columns, key=tuple(key), slice_days=resolve_chunk_days(period, chunk_days))


def label_series(series: DataFrame, period: str = "1d", *, params: RuleParams = DEFAULT_PARAMS,
                 only: list[str] | None = None, chunk_days: int | str | None = AUTO,
                 key: Sequence[str] = (L.SYMBOL,)) -> DataFrame:
    """Add label columns (all 14, or ``only``) to a clean series.

    ``chunk_days``: ``"auto"`` cuts series into slices of the period's usual
    length, an int into slices of that many days; ``None`` uses whole-series windows.

    ``key`` names the series: ``symbol`` alone, or with ``period`` when several
    bar tables are analysed together so that they never mix.
    """
    return windowed_over_chunks(
        series,
        lambda df, w: add_labels(df, w, params, only),
        chunk_days=resolve_chunk_days(period, chunk_days),
        key=key,
        halo=params.lookback_rows,
        fill_cols=("close_price",),
    ).drop("close_price_filled")


def signal_frame(series: DataFrame, period: str = "1d", *, params: RuleParams = DEFAULT_PARAMS,
                 weights: Mapping[str, float] | None = None, min_score: float = L.DEFAULT_MIN_SCORE,
                 extra: Sequence[ExtraRule] = (), chunk_days: int | str | None = AUTO,
                 key: Sequence[str] = (L.SYMBOL,)) -> DataFrame:
    """Labels, both scores, the trade class and the strength text of every series row."""
    labelled = label_series(series, period, params=params, chunk_days=chunk_days, key=key)
    return add_scores(labelled, weights, min_score, extra)


def analyze_bars(bars: DataFrame, period: str = "1d", *, columns: list[str] | None = None,
                 **kwargs) -> DataFrame:
    """Dedup raw bar deliveries and run the whole signal pipeline on them.

    ``columns`` chooses the bar columns carried through (default: market and
    the rule inputs); pass ``BAR_COLUMNS`` to keep every input column.
    """
    series = clean_series(bars, period, columns, key=kwargs.get("key", (L.SYMBOL,)),
                          chunk_days=kwargs.get("chunk_days", AUTO))
    return signal_frame(series, period, **kwargs)


def stored_rows(frame: DataFrame) -> DataFrame:
    """The 21 stored columns of a signal frame, in table order."""
    return frame.select(*L.STORED_COLUMNS)


def as_of(bars: DataFrame, ingested_before: str) -> DataFrame:
    """The bar table as it stood before ``ingested_before`` (rows ingested earlier)."""
    return bars.where(F.col(L.INGESTED_AT) < F.lit(ingested_before).cast("timestamp_ntz"))
