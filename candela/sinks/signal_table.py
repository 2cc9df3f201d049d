"""The stored signal table: conforming rows, naming, versioned upserts and ids.

A signal table keeps results across runs under the logical key
``(symbol, datetime)``. Plain Parquet has neither ``MERGE`` nor identity
columns, so an upsert here is:

1. stage the new rows (a written copy: the pipeline runs once and lineage is cut),
2. check that their keys are unique and non-NULL,
3. join the years that the staged rows fall in with these rows on the key:
   matched rows take the new values and keep their ``id``; target-only rows
   stay as they are; new rows get fresh ids above every existing id,
4. write these years as a new version folder. A version counts only once its
   write has committed (``_SUCCESS``), so a failed merge leaves the previous
   version current, and readers always see a complete table.

A version holds either the whole table or only the years that it changed. Each
year is read from the newest version that has it. Of other years only the ids are
read, and their files stay as they are.

One writer per table is assumed.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.sinks.partitioned import dealt_by
from candela.sinks.storage import list_children, path_exists
from candela.sources.bars import signal_table_schema

KEY = [L.SYMBOL, L.DATETIME]
YEAR = "bar_year"
VERSION = re.compile(r"v=(\d+)(-years)?")  # with the suffix: only the years that changed


def signal_table_name(source_table: str | None) -> str:
    """Target table for a source bar table.

    The last dotted part of the source name, brackets removed; if it holds an
    ``_``, the text after the last ``_`` is appended to ``trade_signals_``;
    otherwise, or for an empty name, the target is ``trade_signals``.
    """
    name = (source_table or "").split(".")[-1].replace("[", "").replace("]", "").strip()
    if "_" in name:
        tail = name.rsplit("_", 1)[1]
        if tail:
            return f"trade_signals_{tail}"
    return "trade_signals"


def conform_signals(df: DataFrame) -> DataFrame:
    """Project to the 21 stored columns in their order.

    A missing ``symbol`` becomes ``'Unknown'``; missing label or class columns
    become ``''``; missing numeric columns become typed NULLs.
    """
    schema = signal_table_schema(with_id=False)
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == L.SYMBOL:
            cols.append(F.lit(L.UNKNOWN_SYMBOL).alias(f.name))
        elif f.dataType.simpleString() == "string":
            cols.append(F.lit(L.NO_SIGNAL).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def check_unique_keys(df: DataFrame, key: list[str] = KEY) -> None:
    """Raise if any key is NULL or occurs twice (one aggregate over the key columns only)."""
    any_null = F.greatest(*[F.col(c).isNull().cast("int") for c in key]) == 1
    found = (
        df.groupBy(*key).agg(F.count(F.lit(1)).alias("_c"))
        .agg(F.sum(F.when(any_null, F.col("_c")).otherwise(0)).alias("nulls"),
             F.sum(F.when(~any_null & (F.col("_c") > 1), 1).otherwise(0)).alias("dups"))
        .first()
    )
    null_count, dup_count = found["nulls"] or 0, found["dups"] or 0
    if null_count or dup_count:
        raise ValueError(f"source keys must be unique and non-NULL: {null_count} NULL keys, "
                         f"{dup_count} repeated keys")


def number_rows(staged: DataFrame, base_id: int, id_col: str = L.SIGNAL_ID) -> DataFrame:
    """Give rows that were read from stored files the ids above ``base_id``, one after the other.

    A row's number is its place in its file after the rows of the files before it, so only
    row counts per file are added up, and a rerun deals the same ids.
    """
    placed = staged.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = files.select("_file", (F.sum("_rows").over(Window.orderBy("_file")) - F.col("_rows")).alias("_before"))
    return placed.join(before, "_file").withColumn(
        id_col, (F.lit(base_id + 1) + F.col("_before") + F.col("_row")).cast("long")).drop("_file", "_row", "_before")


def merge_signals(target: DataFrame, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge ``source`` rows into ``target`` by (symbol, datetime).

    Returns ``(kept_or_updated, inserted)``: target rows with matched ones
    updated (ids kept; a key present twice in the target updates both), and
    source rows without a target row, still without ids.
    """
    t = target.select(L.SIGNAL_ID, *L.STORED_COLUMNS).alias("t")
    s = source.select(*L.STORED_COLUMNS).withColumn("_s", F.lit(True)).alias("s")
    matched = F.col("_s").isNotNull()
    values = [F.when(matched, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in L.REPLACED_COLUMNS]
    kept = t.join(s, KEY, "left").select(L.SIGNAL_ID, *KEY, *values)
    inserted = source.join(target.select(*KEY), KEY, "left_anti")
    return kept.select(L.SIGNAL_ID, *L.STORED_COLUMNS), inserted.select(*L.STORED_COLUMNS)


@dataclass
class SignalTable:
    """A versioned signal table in folder ``<root>/<name>``."""

    spark: SparkSession
    root: str
    name: str

    @property
    def path(self) -> str:
        return f"{self.root.rstrip('/')}/{self.name}"

    def _version_folders(self) -> dict[int, str]:
        """Name of each committed version's folder, oldest first."""
        found = {int(m[1]): m[0] for m in map(VERSION.fullmatch, list_children(self.spark, self.path)) if m}
        return {v: found[v] for v in sorted(found) if path_exists(self.spark, f"{self.path}/{found[v]}/_SUCCESS")}

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        return list(self._version_folders())

    def year_folders(self, version: int | None = None) -> dict[str, str]:
        """Where each year of the current (or a given) version is stored."""
        years: dict[str, str] = {}
        for v, name in reversed(self._version_folders().items()):
            if version is not None and v > version:
                continue
            for child in list_children(self.spark, f"{self.path}/{name}"):
                if child.startswith(f"{YEAR}="):
                    years.setdefault(child.removeprefix(f"{YEAR}="), f"{self.path}/{name}/{child}")
            if not name.endswith("-years"):
                break
        return years

    def exists(self) -> bool:
        return bool(self.versions())

    def _read_folders(self, folders: list[str]) -> DataFrame:
        schema = signal_table_schema(with_id=True)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self, version: int | None = None) -> DataFrame:
        """The current (or a given) version; an empty table if none was written yet."""
        return self._read_folders(list(self.year_folders(version).values()))

    def create_if_absent(self) -> None:
        """Create the table as an empty first version unless it already exists."""
        if not self.exists():
            self.load(self.spark.createDataFrame([], signal_table_schema(with_id=True)))

    def load(self, rows: DataFrame) -> None:
        """Write ``rows`` (id plus the 21 columns) as the next version, as they are, in place of the whole table.

        Loading what ``read`` returns gathers a table of many small versions in one.
        """
        self._write_version(rows.select(L.SIGNAL_ID, *L.STORED_COLUMNS), "")

    def _write_version(self, df: DataFrame, suffix: str) -> None:
        # A folder left by a failed attempt has no _SUCCESS; its number is passed over.
        taken = [int(m[1]) for m in map(VERSION.fullmatch, list_children(self.spark, self.path)) if m]
        path = f"{self.path}/v={max(taken, default=0) + 1:06d}{suffix}"
        dealt_by(df.withColumn(YEAR, F.year(L.DATETIME)), YEAR).write.mode("errorifexists").partitionBy(YEAR).parquet(path)

    def stage(self, rows: DataFrame, conform: bool = True) -> DataFrame:
        """Write rows to be merged into a staging folder of the table and read them back.

        The pipeline producing ``rows`` then runs once, however many times the
        staged copy is read (key check, merge, reports).
        """
        path = f"{self.path}/_staging/{uuid.uuid4().hex[:12]}"
        (conform_signals(rows) if conform else rows).write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def upsert_staged(self, staged: DataFrame) -> DataFrame:
        """Merge staged rows (the 21 stored columns) into the table; returns the new version.

        Only the years of the staged rows are merged and written again. Re-applying the same rows writes
        these years as they were; if anything fails before the new version commits, the previous one
        stays current.
        """
        self.create_if_absent()
        check_unique_keys(staged)
        stored = self.year_folders()
        years = {row[0] for row in staged.select(F.year(L.DATETIME).cast("string")).distinct().collect()}
        base = self.read().agg(F.max(L.SIGNAL_ID)).first()[0] or 0 if stored else 0
        touched = [folder for year, folder in stored.items() if year in years]
        if touched:
            kept, inserted = merge_signals(self._read_folders(touched), staged)
            merged = kept.unionByName(number_rows(self.stage(inserted), int(base)).select(L.SIGNAL_ID, *L.STORED_COLUMNS))
        else:  # every row is new
            merged = number_rows(staged, int(base)).select(L.SIGNAL_ID, *L.STORED_COLUMNS)
        if years:
            self._write_version(merged, "-years")
        return self.read()

    def upsert(self, source: DataFrame) -> DataFrame:
        """Stage ``source`` and merge it into the table; returns the new version."""
        return self.upsert_staged(self.stage(source))


def change_summary(target: DataFrame, source: DataFrame) -> DataFrame:
    """Per symbol: rows an upsert of ``source`` would insert, update, leave unchanged or keep.

    ``updated`` counts matched target rows whose 19 replaced columns differ
    (NULL-safe, doubles compared exactly); ``kept`` counts target rows without
    a source row.
    """
    t = target.select(*L.STORED_COLUMNS).withColumn("_t", F.lit(True))
    s = source.select(*L.STORED_COLUMNS).withColumn("_s", F.lit(True))
    j = t.alias("t").join(s.alias("s"), on=KEY, how="full_outer")
    same = F.lit(True)
    for c in L.REPLACED_COLUMNS:
        same = same & F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}"))
    both = F.col("_t").isNotNull() & F.col("_s").isNotNull()
    return (
        j.groupBy(L.SYMBOL).agg(
            F.count(F.when(F.col("_t").isNull(), 1)).alias("inserted"),
            F.count(F.when(both & ~same, 1)).alias("updated"),
            F.count(F.when(both & same, 1)).alias("unchanged"),
            F.count(F.when(F.col("_s").isNull(), 1)).alias("kept"),
        )
    )
