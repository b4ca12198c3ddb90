"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses existing data if the job fails, and a dynamic partition
overwrite cannot clear a partition. Each write is therefore staged and validated in a new directory,
then committed by creating a version manifest that lists the table's directories. Unreferenced
directories are retained for in-flight readers. Each table supports one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import chain
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    expr,
    isnull,
    lit,
    sha2,
    when,
)
from pyspark.sql.types import StructType

from cohortmart.operators.picks import top_row
from cohortmart.operators.sizing import input_bytes
from cohortmart.operators.validation import enforce_constraints
from cohortmart.sources import files, schemas

# Appends and upserts are stored as pending deltas. At MAX_PENDING_WRITES they are merged into one
# delta, or compacted into the base table if they have reached COMPACTION_THRESHOLD of its size.
MAX_PENDING_WRITES = 8
COMPACTION_THRESHOLD = 0.25
UPSERT_METADATA_SCHEMA = schemas.schema(_version="bigint", _removed="boolean")
# `sort_by` cast to a date. Spark pushes date filters down to Parquet, but not timestamp_ntz ones.
DAY_COLUMN = "_day"
VERSION_FILE_TEMPLATE = "{:010d}.json"
NULL_PARTITION = "null"
PARTITION_PREFIX = "is-"
# Partition values that are safe as directory names on any file system. Other values are hashed.
SAFE_PARTITION_PATTERN = "[a-z0-9_-]{1,40}"

ScanFilter = Callable[[DataFrame], DataFrame]


class CommitMarker(NamedTuple):
    """Idempotency token that lets a restarted writer detect work it has already committed."""

    writer: str
    work: str


@dataclass
class _VersionManifest:
    """Table metadata stored in a single version file."""

    number: int
    schema: dict
    slices: dict[str, list[str]] = field(default_factory=dict)
    pending: list[str] = field(default_factory=list)
    marks: dict[str, str] = field(default_factory=dict)

    def slice_folders(self) -> list[str]:
        return [folder for name in sorted(self.slices) for folder in self.slices[name]]


def _no_filter(scan: DataFrame) -> DataFrame:
    return scan


def _filter_days(scan: DataFrame, day_filter: Column | None) -> DataFrame:
    return scan if day_filter is None else scan.filter(day_filter | isnull(DAY_COLUMN))


def _encode_partition_names(values: Iterable[str | None]) -> set[str]:
    def encode_value(value: str) -> str:
        is_safe = re.fullmatch(SAFE_PARTITION_PATTERN, value)
        return PARTITION_PREFIX + (
            value if is_safe else hashlib.sha256(value.encode()).hexdigest()
        )

    return {
        NULL_PARTITION if value is None else encode_value(value) for value in values
    }


@dataclass(frozen=True)
class StoredTable:
    """A versioned Parquet table at `path`. It reads as empty until the first write.

    Attributes:
        key: Primary key columns, which must be non-null and jointly unique.
        required: Additional columns that must be non-null.
        slice_by: Low-cardinality string partition column. Partitions can be replaced individually.
        slice_in_key: SQL expression over the key that `slice_by` must equal in every row. A key
            then cannot span partitions, so replacing some partitions does not scan the others.
        sort_by: Date or timestamp column that each file is sorted by, enabling data skipping.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    slice_by: str | None = None
    slice_in_key: str | None = None
    sort_by: str | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current().number > 0

    def has(self, marker: CommitMarker) -> bool:
        """Return whether `marker` is the latest one its writer committed to this table."""
        return self._current().marks.get(marker.writer) == marker.work

    def read(self, partitions: Iterable[str | None] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        return self._read(partitions, _no_filter)

    def read_days(self, day_filter: Column) -> DataFrame:
        """Read rows whose `DAY_COLUMN` is null or matches `day_filter`. For unkeyed tables only."""
        return self._read(None, lambda scan: _filter_days(scan, day_filter))

    def read_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read rows whose `DAY_COLUMN` is null or within the inclusive date range.

        An upsert may change a row's date, so the filter is applied to its latest version.
        """
        return _filter_days(self.read(), col(DAY_COLUMN).between(start_date, end_date))

    def read_matching(
        self,
        lookup_df: DataFrame,
        day_filter: Column | None = None,
        partitions: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read rows that match `lookup_df` on whichever key columns it contains.

        A small key set avoids shuffling the table. To avoid a full scan as well, pass the
        `partitions` that contain the rows or a `day_filter` that their `DAY_COLUMN` satisfies.
        """
        keys = lookup_df.select(
            [name for name in self.key if name in lookup_df.columns]
        ).distinct()
        return self._read(
            partitions,
            lambda df: _filter_days(df, day_filter).join(keys, keys.columns, "semi"),
        )

    def overwrite(self, df: DataFrame, marker: CommitMarker | None = None) -> None:
        """Replace the whole table."""
        manifest = self._current()
        manifest.schema = self.schema.jsonValue()
        manifest.slices, manifest.pending = self._stage(df), []
        self._check(manifest.slice_folders())
        self._publish(manifest, marker)

    def replace_slices(
        self,
        partitions: Iterable[str | None],
        df: DataFrame,
        marker: CommitMarker | None = None,
    ) -> None:
        """Overwrite only the given `slice_by` partitions, clearing any with no rows in `df`."""
        if self._writable().pending:
            self.compact()
        manifest = self._current()
        targets = _encode_partition_names(partitions)
        staged = self._stage(df)
        if unexpected := staged.keys() - targets:
            raise ValueError(
                f"rows lie outside the slices to replace: {sorted(unexpected)}"
            )
        retained = {
            name: folders
            for name, folders in manifest.slices.items()
            if name not in targets
        }
        manifest.slices = retained | staged
        self._check(
            [*chain(*staged.values())]
            if self.slice_in_key
            else manifest.slice_folders()
        )
        self._publish(manifest, marker)

    def append(self, df: DataFrame, marker: CommitMarker | None = None) -> None:
        """Append rows to an unkeyed table."""
        if self.key:
            raise ValueError(f"appending could repeat a key of {self.path}; use upsert")
        self._add_pending(
            self._with_room(), schemas.conform_to_schema(df, self.schema), marker
        )

    def upsert(
        self,
        df: DataFrame,
        marker: CommitMarker | None = None,
        remove: DataFrame | None = None,
    ) -> None:
        """Upsert rows by key and delete the rows in `remove`, writing only the delta."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        delta_df = schemas.conform_to_schema(df, self.schema).withColumn(
            "_removed", lit(False)
        )
        if remove is not None:
            tombstones = schemas.conform_to_schema(remove, self.schema).withColumn(
                "_removed", lit(True)
            )
            delta_df = delta_df.unionByName(tombstones)
        manifest = self._with_room()
        next_version = lit(manifest.number + 1).cast("bigint")
        self._add_pending(
            manifest, delta_df.withColumn("_version", next_version), marker
        )

    def compact(self) -> None:
        """Rewrite the table with its deltas merged in to speed up reads after many small writes."""
        self.overwrite(self.read())

    def add_missing_columns(self) -> list[str]:
        """Add declared columns missing from the stored schema and return their names.

        This is a metadata-only change: existing files return null for the new columns.
        """
        manifest = self._current()
        stored_schema = StructType.fromJson(manifest.schema)
        if mismatched := [
            column.name for column in stored_schema if column not in self.schema.fields
        ]:
            raise ValueError(
                f"{self.path} has columns of another name or type: {mismatched}"
            )
        missing = [
            name for name in self.schema.names if name not in stored_schema.names
        ]
        if missing:
            manifest.schema = self.schema.jsonValue()
            self._publish(manifest, None)
        return missing

    def obsolete_folders(self) -> list[str]:
        """List directories of replaced or failed writes. Delete only while the table is idle."""
        manifest = self._current()
        in_use = {
            folder.partition("/")[0]
            for folder in manifest.slice_folders() + manifest.pending
        }
        all_folders = files.list_names(self.spark, self._location(""))
        return [
            self._location(folder) for folder in all_folders if folder not in in_use
        ]

    def _location(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if self.sort_by:
            schema = StructType([*schema, *schemas.schema(**{DAY_COLUMN: "date"})])
        if not folders:
            null_cols = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self.spark.range(0).select(null_cols).limit(0)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(self._location, folders))

    def _read(
        self, partitions: Iterable[str | None] | None, scan_filter: ScanFilter
    ) -> DataFrame:
        if partitions is None:
            return self._rows(self._current(), scan_filter)
        manifest = self._current()
        partition_names = _encode_partition_names(partitions)
        manifest.slices = {
            name: manifest.slices.get(name, []) for name in partition_names
        }
        return self._rows(manifest, scan_filter).filter(
            self._slice_name().isin(*partition_names)
        )

    def _rows(self, manifest: _VersionManifest, scan_filter: ScanFilter) -> DataFrame:
        """Merge a version's base data and deltas. `scan_filter` first selects keys in each scan."""
        schema = StructType.fromJson(manifest.schema)
        if not (self.key and manifest.pending):
            df = scan_filter(
                self._scan(manifest.slice_folders() + manifest.pending, schema)
            )
        else:
            delta_df = self._pending_rows(manifest, scan_filter)
            base_df = scan_filter(self._scan(manifest.slice_folders(), schema))
            unchanged_df = base_df.join(delta_df, list(self.key), "left_anti")
            df = unchanged_df.unionByName(
                delta_df.filter(~col("_removed")).select(base_df.columns)
            )
        return df.select(schema.names)

    def _pending_rows(
        self, manifest: _VersionManifest, scan_filter: ScanFilter = _no_filter
    ) -> DataFrame:
        """Return the pending appends, or the latest pending upsert for each key."""
        schema = StructType.fromJson(manifest.schema)
        if not self.key:
            return self._scan(manifest.pending, schema)
        upserts = scan_filter(
            self._scan(manifest.pending, StructType([*schema, *UPSERT_METADATA_SCHEMA]))
        )
        return top_row(upserts, self.key, [desc("_version")])

    def _slice_name(self) -> Column:
        if self.slice_by is None:
            return lit(NULL_PARTITION)
        value = col(self.slice_by)
        name = when(value.rlike(rf"\A{SAFE_PARTITION_PATTERN}\z"), value).otherwise(
            sha2(value, 256)
        )
        return coalesce(concat(lit(PARTITION_PREFIX), name), lit(NULL_PARTITION))

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        """Write `df` to a new directory that is not yet visible to readers and return its name."""
        folder = uuid4().hex
        if self.sort_by:
            dated_df = df.withColumn(DAY_COLUMN, col(self.sort_by).cast("date"))
            df = dated_df.sortWithinPartitions(*partition_by, self.sort_by)
        df.write.partitionBy(*partition_by).parquet(self._location(folder))
        return folder

    def _stage(self, df: DataFrame) -> dict[str, list[str]]:
        """Stage `df` with the table's schema and return the directories for each partition."""
        df = schemas.conform_to_schema(df, self.schema)
        if self.slice_by is None:
            return {NULL_PARTITION: [self._write(df)]}
        folder = self._write(
            df.withColumn("table_slice", self._slice_name()), "table_slice"
        )
        partition_dirs = files.list_names(self.spark, self._location(folder))
        return {name.partition("=")[2]: [f"{folder}/{name}"] for name in partition_dirs}

    def _check(self, folders: list[str]) -> None:
        if not (self.key or self.required):
            return
        df = self._scan(folders, self.schema)
        required = self.required
        if self.slice_in_key:
            matches_partition = when(
                expr(self.slice_in_key) == col(self.slice_by), True
            )
            df = df.withColumn("_in_slice", matches_partition)
            required = (*required, "_in_slice")
        enforce_constraints(df, self.key, required, self.path)

    def _current(self) -> _VersionManifest:
        """Load the latest manifest. Versions have no gaps, so exponential search avoids listing."""

        def manifest_path(version: int) -> str:
            return f"{self.path}/versions/{VERSION_FILE_TEMPLATE.format(version)}"

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, manifest_path(version))

        low, high = 0, 1
        while not is_missing(high):
            low, high = high, 2 * high
        latest = low + bisect_left(range(low + 1, high), True, key=is_missing)
        if not latest:
            return _VersionManifest(0, self.schema.jsonValue())
        return _VersionManifest(
            **json.loads(files.read_text(self.spark, manifest_path(latest)))
        )

    def _writable(self) -> _VersionManifest:
        manifest = self._current()
        if StructType.fromJson(manifest.schema) != self.schema:
            raise ValueError(
                f"{self.path} has an older layout; add the missing columns first"
            )
        return manifest

    def _with_room(self) -> _VersionManifest:
        """Return the current manifest, compacting first if it is at the pending write limit."""
        manifest = self._writable()
        if len(manifest.pending) < MAX_PENDING_WRITES:
            return manifest
        delta_df = self._pending_rows(manifest)
        base_df = self._scan(manifest.slice_folders(), self.schema)
        if input_bytes(delta_df) < COMPACTION_THRESHOLD * input_bytes(base_df):
            manifest.pending = [self._write(delta_df)]
            return manifest
        self.compact()
        return self._current()

    def _add_pending(
        self, manifest: _VersionManifest, df: DataFrame, marker: CommitMarker | None
    ) -> None:
        manifest.pending.append(self._write(df))
        self._check(manifest.pending[-1:])
        self._publish(manifest, marker)

    def _publish(self, manifest: _VersionManifest, marker: CommitMarker | None) -> None:
        manifest.number += 1
        if marker:
            manifest.marks[marker.writer] = marker.work
        file_name = VERSION_FILE_TEMPLATE.format(manifest.number)
        text = json.dumps(asdict(manifest))
        files.create_text_atomically(
            self.spark, f"{self.path}/versions", file_name, text
        )
