"""Merge-on-read upserts for plain Parquet directories.

To avoid rewriting a large table for every small batch, each batch is written to its own directory,
named ``<first version>-<last version>``, and readers take each key from the latest directory that
contains it. A directory is visible only after Spark marks it complete, so partial writes are never
read. Rewriting the latest version overwrites it.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbline.operators.joins import broadcast_if_small
from curbline.operators.rows import first_per_key, create_empty_df
from curbline.storage.buckets import BucketSpec
from curbline.storage.files import (
    join_path,
    find_paths,
    is_write_complete,
    read_table,
    write_table,
)

MERGE_FACTOR = 16


class _VersionRange(NamedTuple):
    first: int
    last: int


class UpsertTable:
    """A single-writer table with one row per non-null ``key`` and versions numbered from 0.

    Every ``merge_factor`` directories in the same tier are compacted into one, so the number to
    read grows logarithmically with the version count. Nothing is deleted: see
    :meth:`superseded_folders`. If ``buckets`` is set, the base (oldest and largest) directory is
    bucketed and only later changes are shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        merge_factor: int = MERGE_FACTOR,
        buckets: BucketSpec | None = None,
    ):
        if merge_factor < 2:
            raise ValueError("merge_factor must be at least 2")
        self.spark = spark
        self.folder = folder
        self.schema = schema.toNullable()
        self.key = list(key)
        self.merge_factor = merge_factor
        self.buckets = buckets

    def next_version(self) -> int:
        """Return the version after the last committed one, or 0 if there is none."""
        return next((r.last + 1 for r in self._walk_back(math.inf)), 0)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``."""
        return self._combine(self._current(before))

    def with_previous(
        self,
        df: DataFrame,
        before: float = math.inf,
        among: Column | None = None,
        since: int = 0,
    ) -> DataFrame:
        """Add each key's existing table row to ``df`` as the struct column ``previous``.

        ``df`` should be materialized and have one row per key. The table is filtered to these keys
        during the scan, so a small batch does not shuffle it. The ``among`` predicate and the
        min/max range of the first key column are pushed down to Parquet.
        Directories whose version range ends before ``since`` are skipped.
        """
        ranges = [r for r in self._current(before) if r.last >= since]
        if not ranges:
            return df.withColumn("previous", F.lit(None).cast(self.schema))
        key_field = self.schema[self.key[0]]
        bounds = df.agg(
            *(fn(key_field.name).cast("string") for fn in (F.min, F.max))
        ).first()
        in_range = F.col(key_field.name).between(
            *(F.lit(bound).cast(key_field.dataType) for bound in bounds)
        )
        candidates_df = self._scan(ranges).filter(
            in_range if among is None else in_range & among
        )
        keys_df = broadcast_if_small(df.select(self.key))
        stored_df = self._newest(candidates_df.join(keys_df, self.key, "left_semi"))
        previous_df = stored_df.select(
            *self.key, F.struct(self.schema.names).alias("previous")
        )
        return df.join(previous_df, self.key, "left")

    def upsert(self, df: DataFrame, version: int) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return a scan of the written rows."""
        stored_df = self._write(df, _VersionRange(version, version))
        n_versions = 1
        while (version + 1) % (n_versions * self.merge_factor) == 0:
            n_versions *= self.merge_factor
        recent_ranges = self._walk_back(version + 1)
        to_compact = sorted(
            takewhile(lambda r: r.first > version - n_versions, recent_ranges)
        )
        if len(to_compact) > 1:
            self._write(
                self._combine(to_compact), _VersionRange(to_compact[0].first, version)
            )
        return stored_df

    def replace(self, df: DataFrame, version: int) -> DataFrame:
        """Replace the table's contents with ``df`` and return a scan of the written rows."""
        return self._write(df, _VersionRange(0, version))

    def current_folders(self) -> list[str]:
        """Return the directories in the current snapshot, oldest first."""
        return [self._path(r) for r in self._current(math.inf)]

    def superseded_folders(self) -> list[str]:
        """Return the directories no longer needed by new readers or a retry of the last write."""
        last_version = self.next_version() - 1
        unused_ranges = set(self._listed()) - set(self._current(before=last_version))
        return [self._path(r) for r in sorted(unused_ranges) if r.last < last_version]

    def _combine(self, ranges: list[_VersionRange]) -> DataFrame:
        if not ranges:
            return create_empty_df(self.spark, self.schema)
        read = self.buckets.read if self._is_bucketed(ranges[0]) else read_table
        base_df = read(self.spark, self._path(ranges[0]), self.schema)
        if len(ranges) == 1:
            return base_df
        changes_df = self._scan(ranges[1:])
        unchanged_df = base_df.join(changes_df.select(self.key), self.key, "left_anti")
        return self._newest(changes_df).unionByName(unchanged_df)

    def _scan(self, ranges: list[_VersionRange]) -> DataFrame:
        """Read ``ranges``, adding the directory name, which sorts by version, as ``_version``."""
        df = self.spark.read.schema(self.schema).parquet(*map(self._path, ranges))
        folder_name = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
        return df.withColumn("_version", folder_name)

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.key, F.desc("_version")).drop("_version")

    def _current(self, before: float) -> list[_VersionRange]:
        """Return the fewest ranges that cover all versions below ``before``, oldest first."""
        return sorted(self._walk_back(before))

    def _walk_back(self, before: float) -> Iterator[_VersionRange]:
        for version_range in sorted(self._listed(), key=lambda r: (-r.last, r.first)):
            if version_range.last < before and is_write_complete(
                self.spark, self._path(version_range)
            ):
                yield version_range
                before = version_range.first

    def _listed(self) -> list[_VersionRange]:
        paths = find_paths(self.spark, self.folder, "[0-9]*-[0-9]*")
        return [
            _VersionRange(*map(int, path.rsplit("/", 1)[1].split("-")))
            for path in paths
        ]

    def _write(self, df: DataFrame, version_range: _VersionRange) -> DataFrame:
        # Reject stale writes: a stream that lost its checkpoint restarts below existing versions.
        if version_range.last < self.next_version() - 1:
            raise ValueError(
                f"{self.folder} is already past version {version_range.last}"
            )
        write = self.buckets.write if self._is_bucketed(version_range) else write_table
        return write(df.select(self.schema.names), self._path(version_range))

    def _is_bucketed(self, version_range: _VersionRange) -> bool:
        return self.buckets is not None and version_range.first == 0

    def _path(self, version_range: _VersionRange) -> str:
        return join_path(
            self.folder, f"{version_range.first:09d}-{version_range.last:09d}"
        )
