"""Versioned merge-on-read tables with idempotent commits, stored as numbered Parquet directories.

Commit cost scales with the size of the change, not the table. A version becomes visible once its
write succeeds and is immutable afterwards, so an interrupted writer simply rewrites the same
version. Periodic snapshots save readers from merging the full history.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentalscope.errors import MissingInputError
from rentalscope.sources import files

VERSION = "version"

MergeRule = Callable[[DataFrame], DataFrame]

_CHANGES, _SNAPSHOT = "changes", "snapshot"
_SUCCESS_MARKER_PATTERN = re.compile(rf"(.*/{VERSION}=(\d+)/kind=(\w+))/_SUCCESS")

_BUCKET, _BUCKETS = "key_bucket", 16_384
# Data skipping works at row group granularity, so keep row groups small.
_ROWS_PER_GROUP = 4096


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Merge rule that deduplicates rows across versions."""
    return rows.drop(VERSION).distinct()


def keep_latest_by(*keys: str) -> MergeRule:
    """Return an upsert merge rule that keeps the row with the highest version for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        values = F.struct(
            *[name for name in rows.columns if name not in (*keys, VERSION)]
        )
        latest_df = rows.groupBy(*keys).agg(F.max_by(values, VERSION).alias("latest"))
        return latest_df.select(*keys, "latest.*")

    return merge


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table. ``merge`` combines rows from multiple versions by key.

    If ``lookup_key`` is set, rows are sorted by that column's hash bucket, so key lookups can skip
    the row groups of all other buckets.
    """

    spark: SparkSession
    folder: str
    merge: MergeRule
    schema: StructType | str | None = None
    changes_per_snapshot: int = 20
    lookup_key: str | None = None

    def latest_version(self) -> int | None:
        """Return the highest committed version, or None if the table has never been written."""
        return max((version for version, _ in self._recent()), default=None)

    def commit(self, version: int, changes_df: DataFrame) -> None:
        """Merge ``changes_df`` into the table. Recommitting a version leaves the data unchanged."""
        self._write(version, _CHANGES, changes_df)
        if len(self._current()) > self.changes_per_snapshot:
            self.commit_snapshot(version, self.read())

    def commit_snapshot(self, version: int, rows: DataFrame) -> None:
        """Replace the table contents with ``rows``."""
        self._write(version, _SNAPSHOT, rows)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``keys_df``."""
        active_paths = self._current()
        df = self._scan(active_paths)
        if keys_df is not None:
            if self.lookup_key:
                # The bucket count is fixed, so the ids can be collected and pushed down as a filter.
                bucket_ids = [
                    row[0]
                    for row in keys_df.select(self._bucket()).distinct().collect()
                ]
                df = df.filter(
                    f"{_BUCKET} IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
                )
            df = df.join(keys_df, keys_df.columns, "left_semi")
        df = df.drop(_BUCKET)
        return self.merge(df) if len(active_paths) > 1 else df.drop(VERSION)

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer need, for retention cleanup."""
        active_paths = self._current()
        return [path for _, _, path in self._complete() if path not in active_paths]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            raise MissingInputError(f"Nothing has been written to {self.folder} yet.")
        schema = (
            self.schema.toDDL() if isinstance(self.schema, StructType) else self.schema
        )
        if schema and self.lookup_key:
            schema += f", {_BUCKET} int"
        reader = self.spark.read.option("basePath", self.folder)
        return reader.load(list(paths), "parquet", schema).drop("kind")

    def _bucket(self) -> Column:
        return (
            F.pmod(F.xxhash64(self.lookup_key), F.lit(_BUCKETS))
            .cast("int")
            .alias(_BUCKET)
        )

    def _write(self, version: int, kind: str, rows: DataFrame) -> None:
        path = f"{self.folder}/{VERSION}={version}/kind={kind}"
        if files.exists(self.spark, f"{path}/_SUCCESS"):
            return
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        if self.lookup_key:
            # Unlike a repartition, a rebalance splits partitions skewed by a hot key.
            bucketed_df = rows.select("*", self._bucket()).hint("rebalance", _BUCKET)
            rows = bucketed_df.sortWithinPartitions(_BUCKET)
            options["parquet.block.row.count.limit"] = _ROWS_PER_GROUP
        rows.write.options(**options).parquet(path, mode="overwrite")

    def _complete(self, version_glob: str = "*") -> list[tuple[int, str, str]]:
        """List committed (version, kind, path) tuples by version, with changes before snapshots."""
        markers = files.glob_paths(
            self.spark, f"{self.folder}/{VERSION}={version_glob}/kind=*/_SUCCESS"
        )
        commits = [
            _SUCCESS_MARKER_PATTERN.fullmatch(marker).groups() for marker in markers
        ]
        return sorted((int(version), kind, path) for path, version, kind in commits)

    def _recent(self) -> list[tuple[int, str]]:
        """List (version, path) for the latest snapshot and later commits, skipping older ones."""
        version_dirs = files.glob_paths(self.spark, f"{self.folder}/{VERSION}=*")
        versions = sorted(
            (path.rpartition("=")[2] for path in version_dirs), key=int, reverse=True
        )
        recent_commits = []
        for version_batch in batched(versions, self.changes_per_snapshot + 1):
            for version, kind, path in reversed(
                self._complete("{" + ",".join(version_batch) + "}")
            ):
                recent_commits.insert(0, (version, path))
                if kind == _SNAPSHOT:
                    return recent_commits
        return recent_commits

    def _current(self) -> Sequence[str]:
        return [path for _, path in self._recent()]
