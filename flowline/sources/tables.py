"""Parquet tables with safe overwrites and upserts, for environments without a table format.

Writes never modify existing data. Each one adds a directory and commits it to a small manifest, so
an interrupted write leaves either the old or the new version, and writers do not need to list
earlier directories. Upserts write only the changed rows, which are merged on read.

Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.types import StructType

from flowline import filesystem
from flowline.operators.cleaning import conform_to_schema
from flowline.operators.joins import semi_join
from flowline.operators.literals import literal_table
from flowline.operators.ranking import keep_last
from flowline.session import settings, get_parallelism
from flowline.sources.files import (
    is_complete,
    create_overwrite_writer,
    validate_path_component,
)

COMPACT_EVERY = 8
# A stream replays only its last micro-batch, but a job may split that batch into several writes.
REMEMBERED_BATCHES = 16

_PART_NAME = re.compile(r"v(?P<first>\d+)-(?P<last>\d+)-(?P<label>.+)")
_TABLE_NO = "_table_no"


class Sink(Protocol):
    """A destination that streaming jobs append to."""

    def append(self, df: DataFrame, batch_key: str) -> None:
        """Append the rows of the batch identified by `batch_key`."""

    def read(self) -> DataFrame:
        """Return all rows."""


class Table(Sink, Protocol):
    """A table backed by files or a database."""

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with `df`, creating it if it does not exist."""


class _Part(NamedTuple):
    """A data directory containing the output of writes `first` through `last`."""

    first: int
    last: int
    label: str

    @property
    def name(self) -> str:
        return f"v{self.first:08d}-{self.last:08d}-{self.label}"


class _Manifest(NamedTuple):
    """The parts in the current snapshot and those of recent batches, both ordered newest first."""

    live: list[_Part]
    batches: list[_Part]

    @property
    def version(self) -> int:
        return self.live[0].last + 1 if self.live else 0

    def parts_of(self, batch_key: str) -> list[_Part]:
        return [part for part in self.batches if part.label == batch_key]


class VersionedTable:
    """A table with the given DDL `schema` that supports appends and full overwrites.

    If `sort_column` (a time or integer ID column) is set, files are sorted by it. Lookups on that
    column can then skip unrelated data, regardless of how much history the table holds.
    """

    # Appends are compacted only to limit the directory count, so old data is never rewritten.
    _most_writes_folded: float = COMPACT_EVERY**2

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        sort_column: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.sort_column = sort_column

    def version(self) -> int:
        """Return the number of committed writes, or 0 if the table does not exist yet."""
        return self._manifest().version

    def has_batch(self, batch_key: str) -> bool:
        """Return whether `batch_key` matches one of the last `REMEMBERED_BATCHES` batches."""
        return bool(self._manifest().parts_of(batch_key))

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with `among` on all of its columns.

        The returned DataFrame is a snapshot and is unaffected by later writes.
        """
        parts = self._manifest().live
        df = self._scan(parts)
        if among is not None and parts:
            df = semi_join(df, among, among.columns, self.sort_column)
        return self._merged(df) if len(parts) > 1 else df

    def read_batch(self, batch_key: str) -> DataFrame:
        """Return the rows written by a recent batch."""
        return self._scan(self._manifest().parts_of(batch_key))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        manifest = self._manifest()
        part = _Part(0, manifest.version, "full")
        self._write(self._merged(df), part)
        self._commit(_Manifest([part], manifest.batches))

    def append(self, df: DataFrame, batch_key: str | None = None) -> None:
        """Append `df`, skipping the write if `has_batch(batch_key)` is already true."""
        self._add_part(partial(self._write, df), batch_key)

    def superseded(self) -> list[str]:
        """List the directories that new readers no longer need, for a retention job to expire."""
        manifest = self._manifest()
        referenced_parts = {*manifest.live, *manifest.batches}
        older_parts = (
            part for part in self._listed_parts() if part.last < manifest.version
        )
        return [
            self._folder(part) for part in older_parts if part not in referenced_parts
        ]

    def _merged(self, df: DataFrame) -> DataFrame:
        return df

    def _add_part(
        self, write_part: Callable[[_Part], None], batch_key: str | None
    ) -> None:
        manifest = self._manifest()
        if batch_key is not None and manifest.parts_of(
            validate_path_component(batch_key)
        ):
            return
        part = _Part(manifest.version, manifest.version, batch_key or "write")
        write_part(part)
        batches = [part, *manifest.batches] if batch_key else manifest.batches
        self._commit(
            _Manifest(
                self._compact([part, *manifest.live]), batches[:REMEMBERED_BATCHES]
            )
        )

    def _compact(self, live_parts: list[_Part]) -> list[_Part]:
        """Compact the last 8, 64, 512, ... writes into one part at each multiple of that count."""
        write_count, span = live_parts[0].last + 1, 1
        while (
            write_count % (span * COMPACT_EVERY) == 0
            and span < self._most_writes_folded
        ):
            span *= COMPACT_EVERY
        parts = [part for part in live_parts if part.first >= write_count - span]
        if len(parts) == 1:
            return live_parts
        compacted_part = _Part(parts[-1].first, parts[0].last, "compacted")
        self._write(self._merged(self._scan(parts)), compacted_part)
        return [compacted_part, *live_parts[len(parts) :]]

    def _folder(self, part: _Part) -> str:
        return f"{self.path}/{part.name}"

    def _manifest(self) -> _Manifest:
        text = filesystem.read_text(self.spark, f"{self.path}/_manifest")
        if text is None:
            return self._recovered_manifest()
        return _Manifest(
            *([_Part(*part) for part in parts] for parts in json.loads(text))
        )

    def _commit(self, manifest: _Manifest) -> None:
        filesystem.write_text(
            self.spark, f"{self.path}/_manifest", json.dumps(manifest)
        )

    def _listed_parts(self) -> list[_Part]:
        names = filesystem.list_names(self.spark, self.path)
        matches = filter(None, map(_PART_NAME.fullmatch, names))
        return [
            _Part(int(match["first"]), int(match["last"]), match["label"])
            for match in matches
        ]

    def _recovered_manifest(self) -> _Manifest:
        """Rebuild the manifest from complete parts; not all file systems replace it atomically."""
        manifest = _Manifest([], [])
        for part in sorted(
            self._listed_parts(), key=lambda part: (-part.last, part.first)
        ):
            is_live = not manifest.live or part.last < manifest.live[-1].first
            is_recent = (
                part.first == part.last and len(manifest.batches) < REMEMBERED_BATCHES
            )
            if (is_live or is_recent) and is_complete(self.spark, self._folder(part)):
                manifest.live.extend([part] * is_live)
                manifest.batches.extend([part] * is_recent)
        return manifest

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            return literal_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, parts))

    def _write(self, df: DataFrame, part: _Part) -> None:
        df = conform_to_schema(df, self.schema)
        if self.sort_column is not None:
            df = df.sortWithinPartitions(self.sort_column)
        create_overwrite_writer(df).parquet(self._folder(part))


class MergeTable(VersionedTable):
    """A table that uses `merge` to reduce its rows to one per key.

    If `merge` is associative and commutative (e.g. a sum or latest-record selection), the result is
    independent of how the input was batched and the order in which the batches arrived.
    """

    # Compaction drops superseded rows; read and write amplification grow logarithmically.
    _most_writes_folded = math.inf

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        sort_column: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, sort_column)
        self.keys = keys
        self.merge = merge

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with `among` (key columns only)."""
        if among is not None and not set(among.columns) <= set(self.keys):
            raise ValueError(
                f"rows can be picked only by their keys, {list(self.keys)}"
            )
        return super().read(among)

    def append(
        self, df: DataFrame, batch_key: str | None = None, merged: bool = False
    ) -> None:
        """Merge `df` into the table. Set `merged` if it already has one row per key."""
        super().append(df if merged else self.merge(df), batch_key)

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df)


def open_latest_by_key_table(
    spark: SparkSession,
    path: str,
    schema: str,
    keys: Sequence[str],
    order: Sequence[str],
    sort_column: str | None = None,
) -> MergeTable:
    """Open a table that keeps the latest row per key, as ranked by the `order` columns."""
    keep_latest = partial(keep_last, keys=keys, order=order)
    return MergeTable(spark, path, schema, keys, keep_latest, sort_column)


class UpsertTable:
    """A table with one row per key, in which a later write replaces or deletes the earlier row."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        sort_column: str | None = None,
    ) -> None:
        self.keys = keys
        change_schema = f"{schema}, _version bigint, _deleted boolean"
        self._changes = open_latest_by_key_table(
            spark, path, change_schema, keys, ["_version"], sort_column
        )

    def version(self) -> int:
        """Return the number of committed writes, or 0 if the table does not exist yet."""
        return self._changes.version()

    def has_batch(self, batch_key: str) -> bool:
        """Return whether `batch_key` matches one of the last `REMEMBERED_BATCHES` batches."""
        return self._changes.has_batch(batch_key)

    def read(
        self, among: DataFrame | None = None, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined with `among` (key columns only).

        The merge shuffles entire rows regardless of any later projection. Pass the required
        non-key `columns` to prune the rest before the shuffle.
        """
        change_table = self._changes if columns is None else self._changes_to(columns)
        return _drop_tombstones(change_table.read(among))

    def read_batch(self, batch_key: str) -> DataFrame:
        """Return the rows upserted by the given batch."""
        return _drop_tombstones(self._changes.read_batch(batch_key))

    def upsert(
        self,
        df: DataFrame,
        batch_key: str | None = None,
        delete_where: Column | bool = False,
        deleted_to: UpsertTable | None = None,
    ) -> None:
        """Upsert `df` (one row per key), deleting the keys of rows that match `delete_where`.

        If `deleted_to` is given, the deleted rows are upserted into it in the same pass over `df`.
        It must have the same keys and file system as this table and include all of its columns.
        """
        deleted = lit(delete_where)
        version = lit(self.version())
        if deleted_to is None:
            changes_df = df.select(*self._change(df.columns, version, deleted))
            self._changes.append(changes_df, batch_key, merged=True)
            return
        table_indices = when(deleted, lit([0, 1])).otherwise(lit([0]))
        is_main_table = col(_TABLE_NO) == 0
        version = when(is_main_table, version).otherwise(deleted_to.version())
        changes_df = df.withColumn(_TABLE_NO, explode(table_indices)).select(
            _TABLE_NO, *self._change(df.columns, version, deleted & is_main_table)
        )
        _append_to_tables(changes_df, [self._changes, deleted_to._changes], batch_key)

    def superseded(self) -> list[str]:
        """List the directories that new readers no longer need, for a retention job to expire."""
        return self._changes.superseded()

    def _changes_to(self, columns: Sequence[str]) -> MergeTable:
        table = self._changes
        full_schema = StructType.fromDDL(table.schema)
        column_names = (*self.keys, *columns, "_version", "_deleted")
        schema = StructType([full_schema[name] for name in column_names]).toDDL()

        def merge(df: DataFrame) -> DataFrame:
            # Narrow rows compress well, so without repartitioning each task would get far more.
            return table.merge(df.repartition(get_parallelism(table.spark), *self.keys))

        return MergeTable(
            table.spark, table.path, schema, self.keys, merge, table.sort_column
        )

    def _change(
        self, columns: Sequence[str], version: Column, deleted: Column
    ) -> list[Column]:
        key_cols = map(col, self.keys)
        value_cols = (
            when(~deleted, col(c)).alias(c) for c in columns if c not in self.keys
        )
        return [
            *key_cols,
            *value_cols,
            version.alias("_version"),
            deleted.alias("_deleted"),
        ]


def _append_to_tables(
    df: DataFrame, tables: Sequence[VersionedTable], batch_key: str | None
) -> None:
    """Route rows to `tables` by `_TABLE_NO` in a single write, using the last table's schema."""
    spark = df.sparkSession

    def promote_part(table: VersionedTable, staged_path: str, part: _Part) -> None:
        if not filesystem.exists(spark, staged_path):
            table._write(literal_table(spark, table.schema), part)
        elif filesystem.exists(spark, table._folder(part)):
            # Overwrite the directory left by an attempt that failed before committing.
            table._write(spark.read.schema(table.schema).parquet(staged_path), part)
        else:
            filesystem.write_text(spark, f"{staged_path}/_SUCCESS", "")
            filesystem.move_directory(spark, staged_path, table._folder(part))

    df = conform_to_schema(df, f"{_TABLE_NO} int, {tables[-1].schema}")
    with filesystem.temporary_folder(spark, f"{tables[0].path}/_staging-") as staging:
        # Allow one open file per table in each task to avoid sorting the rows by table.
        with settings(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": len(tables) + 1}
        ):
            df.write.partitionBy(_TABLE_NO).parquet(staging)
        for i, table in enumerate(tables):
            table._add_part(
                partial(promote_part, table, f"{staging}/{_TABLE_NO}={i}"), batch_key
            )


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.where(~col("_deleted")).drop("_version", "_deleted")
