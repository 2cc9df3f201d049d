"""Column expressions shared by sources, rules, scoring and reports.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from candela.functions import labels as L



def epoch_date() -> Column:
    return F.lit("1970-01-01").cast("date")

# Bar times written as text: four-digit year, two-digit fields, a space or a 'T'.
BAR_TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double column with NaN turned into NULL, so comparisons treat it as missing."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def parse_bar_time(text: str | Column) -> Column:
    """Strictly parse a text bar time into TIMESTAMP_NTZ, NULL when it is not one.

    Accepts exactly ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DDTHH:MM:SS`` naming a
    real calendar date and time; blank, padded, partial or impossible texts give
    NULL. No time-zone conversion takes place.
    """
    t = col_(text)
    return F.when(
        t.rlike(BAR_TIME_TEXT_PATTERN),
        F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"),
    )


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock TIMESTAMP_NTZ.

    Built from calendar fields, so it never passes through the session time
    zone (a zone with daylight saving would fold or skip wall-clock hours).
    """
    t = col_(ts)
    days = F.datediff(F.to_date(t), epoch_date()).cast("long")
    micros_of_day = (
        F.hour(t).cast("long") * 3_600_000_000
        + F.minute(t).cast("long") * 60_000_000
        + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    )
    return days * 86_400_000_000 + micros_of_day


def time_chunk(ts: str | Column, chunk_days: int) -> Column:
    """Index of the fixed calendar slice of ``chunk_days`` days that holds ``ts``."""
    days = F.datediff(F.to_date(col_(ts)), epoch_date())
    return F.floor(days / F.lit(chunk_days)).cast("long")


# Name of the calendar-slice column of a series.
CHUNK = "_chunk"


def slice_column(ts: str | Column, chunk_days: int, num_partitions: int) -> Column:
    """The ``_chunk`` column of a series that is already hash-partitioned by (key, slice).

    Its metadata records the slice length and partition count, so the windowed
    pass can tell that the rows sit where it needs them and skip its exchange.
    """
    meta = {"candela.sliceDays": int(chunk_days), "candela.slicePartitions": int(num_partitions)}
    return time_chunk(ts, chunk_days).alias(CHUNK, metadata=meta)


def is_presliced(df, chunk_days: int, num_partitions: int) -> bool:
    """Whether ``df`` carries a ``_chunk`` made by ``slice_column`` with these settings."""
    if CHUNK not in df.columns:
        return False
    meta = df.schema[CHUNK].metadata or {}
    return (meta.get("candela.sliceDays") == int(chunk_days)
            and meta.get("candela.slicePartitions") == int(num_partitions))


def crossed_up(a: str | Column, b: str | Column | float, w: WindowSpec) -> Column:
    """``a > b`` now and ``a <= b`` on the previous row; NULL (no match) on a first row."""
    a = col_(a)
    if isinstance(b, (int, float)):
        return (a > F.lit(b)) & (F.lag(a, 1).over(w) <= F.lit(b))
    b = col_(b)
    return (a > b) & (F.lag(a, 1).over(w) <= F.lag(b, 1).over(w))


def crossed_down(a: str | Column, b: str | Column | float, w: WindowSpec) -> Column:
    """``a < b`` now and ``a >= b`` on the previous row; NULL (no match) on a first row."""
    a = col_(a)
    if isinstance(b, (int, float)):
        return (a < F.lit(b)) & (F.lag(a, 1).over(w) >= F.lit(b))
    b = col_(b)
    return (a < b) & (F.lag(a, 1).over(w) >= F.lag(b, 1).over(w))


def first_match(cases: list[tuple[Column, str]], default: str = L.NO_SIGNAL) -> Column:
    """A label column: the text of the first condition that holds, else ``default``.

    A NULL condition does not hold, so missing inputs fall through to the default.
    """
    out = None
    for cond, text in cases:
        out = F.when(cond, F.lit(text)) if out is None else out.when(cond, F.lit(text))
    return out.otherwise(F.lit(default))


def one_decimal(x: str | Column) -> Column:
    """A double as text with one decimal, rounded half-even on its exact binary value."""
    return F.regexp_replace(F.format_number(col_(x), 1), ",", "")


def strength_text(trade_signal: str | Column, buy: str | Column, sell: str | Column) -> Column:
    """Strength text of a classified bar: bull or bear prefix, the score, the suffix."""
    ts = col_(trade_signal)
    return (
        F.when(ts.isin(*L.BUY_CLASSES),
               F.concat(F.lit(L.BULL_PREFIX), one_decimal(buy), F.lit(L.SCORE_SUFFIX)))
        .when(ts.isin(*L.SELL_CLASSES),
              F.concat(F.lit(L.BEAR_PREFIX), one_decimal(sell), F.lit(L.SCORE_SUFFIX)))
        .otherwise(F.lit(L.NO_SIGNAL))
    )


def export_file_stem(symbol: str | Column) -> Column:
    """A symbol with each run of characters other than ASCII letters and digits made one '_'."""
    return F.regexp_replace(col_(symbol), "[^A-Za-z0-9]+", "_")
