"""Patterns that span several bars: labels that follow one another within a few rows.

A pattern is a small automaton. Each of its steps looks back over a bounded number of rows for the step before it,
so a whole pattern reaches back a bounded number of rows too. The sliced windows then find it without holding a symbol's
series in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.operators.rules import DEFAULT_PARAMS, RuleParams, add_labels
from candela.operators.series import DEFAULT_CHUNK_DAYS, windowed_over_chunks


@dataclass(frozen=True)
class Pattern:
    """``steps`` are (label column, label) pairs; each stands 1 to ``within`` rows after the one before it."""

    name: str
    steps: tuple[tuple[str, str], ...]
    within: int = 5

    @property
    def reach(self) -> int:
        return self.within * (len(self.steps) - 1)


BOTTOM_TURN = ((L.MACD_DIV, L.DIV_BOTTOM), (L.MACD_CROSS, L.MACD_GOLDEN_CROSS))
TOP_TURN = ((L.MACD_DIV, L.DIV_TOP), (L.MACD_CROSS, L.MACD_DEATH_CROSS))
TURN_PATTERNS = (
    Pattern("bottom_turn", BOTTOM_TURN),
    Pattern("top_turn", TOP_TURN),
    Pattern("bottom_breakout", (*BOTTOM_TURN, (L.MA_CROSS, L.MA_BREAK_ABOVE))),
    Pattern("top_breakdown", (*TOP_TURN, (L.MA_CROSS, L.MA_BREAK_BELOW))),
)


def find_patterns(series: DataFrame, patterns: Sequence[Pattern] = TURN_PATTERNS, *, params: RuleParams = DEFAULT_PARAMS,
                  chunk_days: int = DEFAULT_CHUNK_DAYS["1d"]) -> DataFrame:
    """One row per pattern and series row on which it ends: where its latest possible start is, and how many bars it spans.

    Other labels in between and gaps in time don't matter, and a label may serve several matches.
    """
    names = sorted({column for p in patterns for column, _ in p.steps})

    def compute(df, w):
        df = add_labels(df, w, params, names).withColumn("_row", F.row_number().over(w))
        starts: dict[tuple, str] = {}
        for pattern in patterns:
            for n in range(1, len(pattern.steps) + 1):
                key = (pattern.steps[:n], pattern.within)
                if key in starts:
                    continue
                column, label = pattern.steps[n - 1]
                if n == 1:
                    start = F.struct(L.DATETIME, "_row")
                else:
                    start = F.max(starts[pattern.steps[: n - 1], pattern.within]).over(w.rowsBetween(-pattern.within, -1))
                starts[key] = f"_start_{len(starts)}"
                df = df.withColumn(starts[key], F.when(F.col(column) == F.lit(label), start))
        return df.withColumn("_matches", F.array(*[
            F.struct(F.lit(p.name).alias("pattern"), F.col(starts[p.steps, p.within]).alias("start")) for p in patterns]))

    rows = windowed_over_chunks(series, compute, chunk_days=chunk_days, fill_cols=(),
                                halo=max(p.reach for p in patterns) + params.lookback_rows)
    return (
        rows.select(L.SYMBOL, L.DATETIME, "_row", F.explode("_matches").alias("_m")).where("_m.start is not null")
        .select("_m.pattern", L.SYMBOL, L.DATETIME, F.col("_m.start.datetime").alias("started_at"),
                (F.col("_row") - F.col("_m.start._row") + 1).cast("long").alias("bars"))
    )
