"""Keep bar and signal tables current while bars stream in.

Bars arrive as files in a landing folder, in arrival order; Structured
Streaming reads them in micro-batches and hands each batch to
``SignalRefresh``, which:

1. merges the batch into the current-bars table (one row per (symbol, bar
   time), the latest delivery wins however late it arrives), rewriting only
   the month partitions the batch touches;
2. recomputes the signals of the touched symbols from their earliest changed
   bar. Of older months their windows need only the last 20 bars and the last known
   close, which are kept as state for every symbol and month, so a late or corrected
   bar costs no look at the whole history of its symbol;
3. merges the recomputed rows into the month-partitioned signal table: rows
   keep their ids, new rows get ids above every existing id, later rows that
   a late or corrected bar changes are updated, never duplicated;
4. refreshes derived tables: each symbol's latest row, per-day counts of
   each trade class (only the touched symbols and days), and the bar at whose opening price each signal
   is carried out. A signal waits for that bar however long it takes, and a late bar can take its place.

The streaming checkpoint records which files were consumed. A batch that stopped
halfway is replayed from the staged copies it had completed, so the stream
resumes without lost or repeated rows, wherever it stopped. No watermark is used: a late
bar is never dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from candela.functions import labels as L
from candela.functions.exprs import CHUNK
from candela.operators import reports
from candela.operators.outcomes import signal_fills
from candela.operators.series import DEFAULT_CHUNK_DAYS, last_rows
from candela.plans.signal_run import signal_frame
from candela.sinks.partitioned import (
    MONTH,
    bar_month,
    month_names,
    read_partitioned,
    replace_partitions,
    replace_table,
    staged_once,
    touched,
)
from candela.sinks.signal_table import KEY, number_rows
from candela.sinks.storage import path_exists
from candela.sources.bars import bar_schema, current_deliveries, rule_values, signal_table_schema

LATEST_COLUMNS = [L.SYMBOL, L.DATETIME, "close_price", L.TRADE_SIGNAL, L.SIGNAL_STRENGTH,
                  L.BUY_SIGNALS, L.SELL_SIGNALS]


FILLS_SCHEMA = StructType([
    StructField(L.SYMBOL, StringType()), StructField(L.DATETIME, TimestampNTZType()), StructField(L.TRADE_SIGNAL, StringType()),
    StructField("fill_at", TimestampNTZType()), StructField("fill_price", DoubleType())])


@dataclass(frozen=True)
class StreamTables:
    """Folders of the tables an incremental job maintains below ``root``."""

    root: str
    period: str = "1m"

    @property
    def bars(self) -> str:
        return f"{self.root}/bars_{self.period}_current"

    @property
    def signals(self) -> str:
        return f"{self.root}/trade_signals_{self.period}"

    @property
    def latest(self) -> str:
        return f"{self.root}/latest_signal_{self.period}"

    @property
    def counts(self) -> str:
        return f"{self.root}/signal_counts_{self.period}"

    @property
    def fills(self) -> str:
        return f"{self.root}/signal_fills_{self.period}"

    @property
    def month_ends(self) -> str:
        return f"{self.root}/month_ends_{self.period}"


class SignalRefresh:
    """``foreachBatch`` handler that folds a batch of bar deliveries into the tables.

    ``staging`` holds each batch's staged copies and must live and end with the stream's
    checkpoint, since both go by batch numbers.
    """

    def __init__(self, tables: StreamTables, staging: str, signals: bool = True, latest: bool = True,
                 counts: bool = True, fills: bool = False):
        self.tables = tables
        self.staging = staging
        self.signals = signals
        self.latest = latest
        self.counts = counts
        self.fills = fills

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        t = self.tables
        chunk_days = DEFAULT_CHUNK_DAYS[t.period]

        # 1. Current deliveries: merge the batch into the touched months.
        incoming = batch.where(F.col(L.DATETIME).isNotNull())
        changes = self._stage(
            incoming.groupBy(L.SYMBOL, bar_month().alias(MONTH)).agg(F.min(L.DATETIME).alias("_since")), batch_id, "changes")
        changed_months = month_names(changes)
        existing = self._stage(touched(read_partitioned(spark, t.bars, bar_schema()), changed_months).drop(MONTH), batch_id, "old_bars")
        merged = current_deliveries(existing.unionByName(incoming), slice_days=chunk_days)
        replace_partitions(merged.drop(CHUNK).withColumn(MONTH, bar_month()), t.bars, self._staged(batch_id, "bars"))
        if not self.signals:
            return

        # 2. Touched symbols, their earliest changed bar, and whether it is later than all their bars so far.
        bars = read_partitioned(spark, t.bars, bar_schema())
        values = [L.SYMBOL, L.DATETIME, *L.RULE_INPUT_COLUMNS]
        month_ends = read_partitioned(spark, t.month_ends, rule_values(bars, values).schema)
        last = month_ends.groupBy(L.SYMBOL).agg(F.max(L.DATETIME).alias("_last"))
        since = changes.groupBy(L.SYMBOL).agg(F.min("_since").alias("_since")).join(last, L.SYMBOL, "left")
        since = self._stage(since.select(L.SYMBOL, "_since", "_last", F.coalesce(F.col("_since") <= F.col("_last"), F.lit(False)).alias("_late")), batch_id, "since")

        # 3. Recompute those symbols from the month of that bar on, after the ends of their earlier months; keep rows from that bar on.
        first_month = bar_month("_since")
        oldest = since.agg(F.min(first_month)).first()[0] or ""
        recent = bars.where(F.col(MONTH) >= oldest).join(since, L.SYMBOL).where(F.col(MONTH) >= first_month)
        before = month_ends.join(since, L.SYMBOL).where(F.col(MONTH) < first_month)
        series = rule_values(recent, [*values, "open_price"]).unionByName(before.select(*values), allowMissingColumns=True)
        table = read_partitioned(spark, t.signals, signal_table_schema(with_id=True))
        known = self._stage(self._from_since(table.where(F.col(MONTH) >= oldest), since.where("_late")).select(F.col(L.SIGNAL_ID).alias("_known_id"), *KEY), batch_id, "known")
        after_all = F.coalesce(F.col(L.DATETIME) > F.col("_last"), F.lit(True))
        fresh = self._from_since(signal_frame(series, t.period), since).select(*L.STORED_COLUMNS, "open_price", after_all.alias("_appended"))
        fresh = self._stage(fresh, batch_id, "fresh")

        # 4. Merge into the signal table, month partitions touched by the fresh rows only.
        columns = [L.SIGNAL_ID, *L.STORED_COLUMNS]
        base = self._stage(table.agg(F.max(L.SIGNAL_ID).alias("m")), batch_id, "last_id").first()["m"] or 0
        months = month_names(fresh.select(bar_month().alias(MONTH)))
        kept = touched(table, months).join(since, L.SYMBOL, "left").where(F.col("_since").isNull() | (F.col(L.DATETIME) < F.col("_since")))
        kept = self._stage(kept.select(*columns), batch_id, "old_signals")
        # Every fresh row gets a new id; rows known before keep theirs. Only those up to their symbol's last bar so far can be known.
        numbered = number_rows(fresh, int(base))
        again = numbered.where("not _appended").join(known, KEY, "left").withColumn(L.SIGNAL_ID, F.coalesce("_known_id", L.SIGNAL_ID))
        content = kept.unionByName(numbered.where("_appended").select(*columns)).unionByName(again.select(*columns))
        replace_partitions(content.withColumn(MONTH, bar_month()), t.signals, self._staged(batch_id, "signals"))

        # 5. Derived tables: latest row per touched symbol, counts per touched day, fills.
        if self.latest:
            self._refresh_latest(spark, fresh, since, batch_id)
        if self.counts:
            self._refresh_counts(spark, fresh, months, batch_id)
        if self.fills:
            self._refresh_fills(spark, fresh, since, batch_id)
        # Last, since an attempt that stops before needs the old state.
        ends = last_rows(rule_values(touched(bars, changed_months), [*values, MONTH]), key=(L.SYMBOL, MONTH))
        replace_partitions(ends, t.month_ends, self._staged(batch_id, "month_ends"))

    @staticmethod
    def _from_since(rows: DataFrame, since: DataFrame) -> DataFrame:
        """Rows of the symbols in ``since`` from their earliest changed bar on."""
        return rows.join(since, L.SYMBOL).where(F.col(L.DATETIME) >= F.col("_since"))

    def _refresh_latest(self, spark: SparkSession, fresh: DataFrame, since: DataFrame, batch_id: int) -> None:
        t = self.tables
        latest_new = reports.latest_row_per_key(fresh, LATEST_COLUMNS)  # fresh rows reach to the end of their series
        latest_old = self._read_small(spark, t.latest, latest_new.schema)
        if latest_old is not None:
            latest_new = latest_old.join(since.select(L.SYMBOL), L.SYMBOL, "left_anti").unionByName(latest_new)
        replace_table(latest_new.select(*LATEST_COLUMNS), t.latest, self._staged(batch_id, "latest"))

    def _refresh_counts(self, spark: SparkSession, fresh: DataFrame, months: list[str], batch_id: int) -> None:
        t = self.tables
        days = fresh.select(F.to_date(L.DATETIME).alias("trade_date")).distinct()
        signals_now = touched(read_partitioned(spark, t.signals, signal_table_schema(with_id=True)), months)
        counts_new = reports.class_counts_per_day(signals_now).join(days, "trade_date", "left_semi")
        counts_old = self._read_small(spark, t.counts, counts_new.schema)
        if counts_old is not None:
            counts_new = counts_old.join(days, "trade_date", "left_anti").unionByName(counts_new)
        replace_table(counts_new.select("trade_date", L.TRADE_SIGNAL, "bars"), t.counts,
                      self._staged(batch_id, "counts"))

    def _refresh_fills(self, spark: SparkSession, fresh: DataFrame, since: DataFrame, batch_id: int) -> None:
        """Carry out signals at the next opening price, and correct earlier fills that a late bar changes.

        Of the signals before the earliest changed bar, only those not carried out before it can change. A signal that
        a correction took back stays in the table without a class, see filled_signals.
        """
        t = self.tables
        columns = [f.name for f in FILLS_SCHEMA]
        table = read_partitioned(spark, t.fills, FILLS_SCHEMA)
        is_open = F.col("fill_at").isNull() | (F.col("fill_at") >= F.col("_since"))
        before = table.where(F.col(L.TRADE_SIGNAL) != F.lit(L.NO_SIGNAL)).join(since, L.SYMBOL).where(is_open)
        before = self._stage(before.select(*columns, (F.col(L.DATETIME) < F.col("_since")).alias("_earlier")), batch_id, "open_fills")
        rows = fresh.select(*KEY, L.TRADE_SIGNAL, "open_price").unionByName(
            before.where("_earlier").select(*KEY, L.TRADE_SIGNAL), allowMissingColumns=True)
        now = self._stage(signal_fills(rows, DEFAULT_CHUNK_DAYS[t.period]).select(*columns), batch_id, "new_fills")
        gone = before.join(now, KEY, "left_anti").select(*KEY, F.lit(L.NO_SIGNAL).alias(L.TRADE_SIGNAL), *[F.lit(None).cast(FILLS_SCHEMA[c].dataType).alias(c) for c in ("fill_at", "fill_price")])
        changed = self._stage(now.unionByName(gone).exceptAll(before.select(*columns)), batch_id, "changed_fills")
        months = month_names(changed.select(bar_month().alias(MONTH)))
        kept = self._stage(touched(table, months).drop(MONTH).join(changed, KEY, "left_anti"), batch_id, "old_fills")
        content = kept.unionByName(changed)
        replace_partitions(content.withColumn(MONTH, bar_month()), t.fills, self._staged(batch_id, "fills"))

    def _stage(self, df: DataFrame, batch_id: int, what: str) -> DataFrame:
        return staged_once(df, self._staged(batch_id, what))

    def _staged(self, batch_id: int, what: str) -> str:
        return f"{self.staging}/{batch_id:09d}/{what}"

    @staticmethod
    def _read_small(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
        if not path_exists(spark, path):
            return None
        return spark.read.schema(schema).parquet(path)


def start_refresh(spark: SparkSession, landing: str, root: str, checkpoint: str, *, period: str = "1m",
                  signals: bool = True, latest: bool = True, counts: bool = True, fills: bool = False,
                  files_per_batch: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Start consuming bar files from ``landing`` into the tables below ``root``.

    Landed files carry timestamp bar times (the schema of ``bars_1d`` and
    ``bars_1m``); feeds with text times are validated first (``bar_validation``).

    ``signals``, ``latest``, ``counts`` and ``fills`` choose which tables beyond the
    current bars are kept. ``available_now`` consumes what has landed (in batches of
    ``files_per_batch`` files, oldest first; ``None``: all at once) and stops; otherwise the stream
    keeps running and picks up new files as they land.
    """
    reader = spark.readStream.schema(bar_schema())
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)
    refresh = SignalRefresh(StreamTables(root, period), f"{checkpoint}/staged", signals, latest, counts, fills)
    writer = stream.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_bars(spark: SparkSession, root: str, period: str = "1m") -> DataFrame:
    return read_partitioned(spark, StreamTables(root, period).bars, bar_schema()).drop(MONTH)


def signal_table(spark: SparkSession, root: str, period: str = "1m") -> DataFrame:
    return read_partitioned(spark, StreamTables(root, period).signals, signal_table_schema(True)).drop(MONTH)


def latest_signals(spark: SparkSession, root: str, period: str = "1m") -> DataFrame:
    return spark.read.parquet(StreamTables(root, period).latest).select(*LATEST_COLUMNS)


def signal_counts(spark: SparkSession, root: str, period: str = "1m") -> DataFrame:
    return spark.read.parquet(StreamTables(root, period).counts).select("trade_date", L.TRADE_SIGNAL, "bars")


def filled_signals(spark: SparkSession, root: str, period: str = "1m") -> DataFrame:
    """Each current trade signal with the bar at whose opening price it was carried out, if there is one yet."""
    table = read_partitioned(spark, StreamTables(root, period).fills, FILLS_SCHEMA).drop(MONTH)
    return table.where(F.col(L.TRADE_SIGNAL) != F.lit(L.NO_SIGNAL))
