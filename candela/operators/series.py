"""Row-offset windows over per-symbol series, split so no symbol lands in one task.

The signal rules look back a fixed number of *bars* (at most 20) along each
symbol's series. ``Window.partitionBy(symbol)`` would put a whole symbol in one
task, and a single symbol can hold a large share of a table (a round-the-clock
pair on one-minute bars). Here each series is cut into calendar slices of
``chunk_days`` days; the window partition is ``(symbol, slice)``. The number of
rows of one slice is bounded by its length divided by the bar period, so task
size stays bounded however skewed the table is.

A slice also needs the bars just before it. For every slice, the ``halo`` most
recent earlier bars of the same symbol are attached as read-only rows:

1. the bars are shuffled once, by symbol and slice;
2. each slice's last ``halo`` bars (its *tail*) are laid end to end along the
   symbol, a few rows per slice; there each bar finds the slices that begin within the
   next ``halo`` bars;
3. copies of these bars join the slices that need them, and the windows run.

Both uses of the bars read the same shuffle, so they are scanned once. Results are exact: the
halo holds every bar a window can reach, and values carried forward over gaps
of any length (a close filled from its last known value) travel along the tails.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.functions.exprs import CHUNK, is_presliced, time_chunk

HALO_FLAG = "_halo"

# The deepest look-back of the signal rules: a z-score over the last 20
# one-bar returns needs the 20 closes before the current bar.
HALO_ROWS = 20

# Calendar length of a slice per bar period, so one slice holds at most about
# 3,650 daily, 8,760 hourly or 10,080 one-minute bars.
DEFAULT_CHUNK_DAYS = {"1d": 3650, "1h": 365, "1m": 7}


def filled_name(c: str) -> str:
    """Name of the carried-forward copy of column ``c``."""
    return f"{c}_filled"


def chunk_window(key: Sequence[str] = (L.SYMBOL,), order: str = L.DATETIME) -> WindowSpec:
    """The window the rules use inside ``windowed_over_chunks``."""
    return Window.partitionBy(*key, CHUNK).orderBy(order)


def windowed_over_chunks(
    series: DataFrame,
    compute: Callable[[DataFrame, WindowSpec], DataFrame],
    *,
    chunk_days: int | None,
    key: Sequence[str] = (L.SYMBOL,),
    order: str = L.DATETIME,
    halo: int = HALO_ROWS,
    fill_cols: Sequence[str] = ("close_price",),
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``compute(df, w)`` with row windows over each key's series.

    ``series`` has one row per ``(key, order)`` and no NULL ``order``.
    ``compute`` adds columns using windows of ``w`` that reach back at most
    ``halo`` rows; it may read ``<c>_filled`` for each ``c`` in ``fill_cols``:
    the last non-NULL value of ``c`` at or before the row in the key's series.
    Returns one row per input row, with ``_chunk`` (the slice index) kept.

    ``chunk_days=None`` puts each key's whole series into one partition, for
    inputs known to be small per key.
    ``num_partitions`` (default ``spark.sql.shuffle.partitions``) is fixed for
    both the bars and the halo rows, so their union stays hash-partitioned.
    A ``series`` from ``bar_series(slice_days=chunk_days)`` with the same
    partition count is used as it is partitioned, without another exchange.
    """
    k = list(key)
    w = chunk_window(k, order)
    frame_to_now = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    if chunk_days is None:
        df = series.withColumn(CHUNK, F.lit(0).cast("long"))
        df = df.withColumns({
            filled_name(c): F.last(c, ignorenulls=True).over(frame_to_now) for c in fill_cols
        })
        return compute(df, w)

    cols = series.columns
    value_cols = [c for c in cols if c not in k and c not in (order, CHUNK)]
    spark = series.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if is_presliced(series, chunk_days, n_parts):
        # Built by ``bar_series(slice_days=...)``: the dedup already ran on the
        # (key, slice) partitioning, so the bars are not shuffled again.
        sliced = series.select(*k, order, *value_cols, CHUNK, F.lit(False).alias(HALO_FLAG),
                               *[F.col(c).alias(f"_src_{c}") for c in fill_cols])
    else:
        sliced = (
            series.withColumn(CHUNK, time_chunk(order, chunk_days))
            .select(*k, order, *value_cols, CHUNK, F.lit(False).alias(HALO_FLAG),
                    *[F.col(c).alias(f"_src_{c}") for c in fill_cols])
            .repartition(n_parts, *k, CHUNK)
        )

    # Tails: each slice's last `halo` rows, with their carried values as far as the slice knows them.
    tails = sliced.select(
        *k, CHUNK, order, *value_cols, F.lead(F.lit(True), halo).over(w).isNull().alias("_tail"),
        *[F.last(c, ignorenulls=True).over(frame_to_now).alias(f"_fill_{c}") for c in fill_cols],
    ).where("_tail")

    # Along the key's tails, the slices that begin within the next `halo` rows need the row.
    along = Window.partitionBy(*k).orderBy(order)
    begins = F.when(~F.lag(CHUNK).over(along).eqNullSafe(F.col(CHUNK)), F.col(CHUNK))
    halo_rows = (
        tails.withColumn("_begins", begins)
        .withColumns({
            f"_fill_{c}": F.last(f"_fill_{c}", ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
            for c in fill_cols
        })
        .withColumn("_wanted", F.collect_list("_begins").over(along.rowsBetween(1, halo)))
        .select(*k, order, *value_cols, F.explode("_wanted").alias(CHUNK), F.lit(True).alias(HALO_FLAG),
                *[F.col(f"_fill_{c}").alias(f"_src_{c}") for c in fill_cols])
    )
    united = sliced.unionByName(halo_rows.repartition(n_parts, *k, CHUNK))
    united = united.withColumns({
        filled_name(c): F.last(f"_src_{c}", ignorenulls=True).over(frame_to_now) for c in fill_cols
    })
    out = compute(united, w)
    return out.where(~F.col(HALO_FLAG)).drop(HALO_FLAG, *[f"_src_{c}" for c in fill_cols])


def last_rows(series: DataFrame, n: int = HALO_ROWS, *, key: Sequence[str] = (L.SYMBOL,), value: str = "close_price") -> DataFrame:
    """Each key's last ``n`` rows, and the last row with a ``value`` if that is an earlier one.

    These rows are all that windows over later bars can reach. Every input part is cut down to them first, so no key is ranked whole in one task.
    """
    def newest(rows: DataFrame, count: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc(L.DATETIME)))
        return rows.withColumn("_place", place).where(F.col("_place") <= count).drop("_place")
    return newest(series, n).unionByName(newest(series.where(F.col(value).isNotNull()), 1)).distinct()


def chunk_sizes(df: DataFrame, key: Sequence[str] = (L.SYMBOL,)) -> DataFrame:
    """Rows per ``(key, slice)`` and the number of rows in earlier slices of the key.

    ``df`` must carry ``_chunk``. The result has one row per slice; it is what
    positions along a series and dense identifiers are built from.
    """
    k = list(key)
    wc = Window.partitionBy(*k).orderBy(CHUNK)
    return (
        df.groupBy(*k, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(
            F.sum("_n").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long"))
    )


def series_position(df: DataFrame, *, key: Sequence[str] = (L.SYMBOL,), order: str = L.DATETIME,
                    name: str = "bar_index") -> DataFrame:
    """Add the 0-based position of each row along its key's series.

    ``df`` must carry ``_chunk``. Each slice is numbered locally and offset by
    the sizes of the key's earlier slices, so no key is numbered in one task.
    """
    k = list(key)
    offsets = chunk_sizes(df, k).select(*k, CHUNK, "_before")
    local = F.row_number().over(chunk_window(k, order)) - 1
    return (
        df.withColumn("_local", local)
        .join(offsets, [*k, CHUNK])
        .withColumn(name, (F.col("_before") + F.col("_local")).cast("long"))
        .drop("_local", "_before")
    )
