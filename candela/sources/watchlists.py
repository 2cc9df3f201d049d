"""Saved analysis requests: parsing their symbol text and resolving their bars.

A watchlist names a bar period, an optional market and raw user text of
symbols separated by commas. Parsing stays inside each row (array functions
on the split text), so it needs no shuffle however long a list is.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions import labels as L

# Unicode white space (tab, no-break space, ideographic space, ...) at either end.
EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def parse_watchlists(watchlists: DataFrame) -> DataFrame:
    """One row per kept item: watchlist_id, 1-based position among kept items, symbol.

    Items are split at ASCII commas only, stripped of white space at both ends,
    and dropped when empty; case and inner characters are kept; repeats stay.
    """
    items = F.filter(
        F.transform(F.split(F.col("entries"), ",", -1), lambda x: F.regexp_replace(x, EDGE_SPACE, "")),
        lambda x: x != F.lit(""),
    )
    return watchlists.select(
        "watchlist_id", F.posexplode(items).alias("_pos", L.SYMBOL)
    ).select("watchlist_id", (F.col("_pos") + 1).cast("int").alias("position"), L.SYMBOL)


def requested_symbols(watchlists: DataFrame) -> DataFrame:
    """Distinct (watchlist_id, symbol) requests with the watchlist's period and market."""
    parsed = parse_watchlists(watchlists).select("watchlist_id", L.SYMBOL).distinct()
    return parsed.join(
        watchlists.select("watchlist_id", "period", F.col("market").alias("wl_market")), "watchlist_id")


def symbol_presence(watchlists: DataFrame, bar_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per watchlist and requested symbol: rows of its period's table (market-limited), and presence.

    ``bar_tables`` maps a period (``1d``, ``1h``, ``1m``) to its bar table.
    Bars are counted per (symbol, market) first, a small aggregate, and only
    that is joined to the requests.
    """
    counts = None
    for period, bars in bar_tables.items():
        c = bars.groupBy(L.SYMBOL, L.MARKET).agg(F.count(F.lit(1)).alias("_n")).withColumn("period", F.lit(period))
        counts = c if counts is None else counts.unionByName(c)
    req = requested_symbols(watchlists)
    matched = req.join(
        counts,
        (req[L.SYMBOL] == counts[L.SYMBOL]) & (req["period"] == counts["period"])
        & (req["wl_market"].isNull() | (req["wl_market"] == counts[L.MARKET])),
        "left",
    )
    return (
        matched.groupBy(req["watchlist_id"], req[L.SYMBOL])
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("bar_count"))
        .withColumn("present", F.col("bar_count") > 0)
    )
