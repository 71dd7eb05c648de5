"""A manifest-based commit log for publishing multiple outputs atomically.

A writer writes its data to new folders and then commits a manifest that references them. Readers
follow the latest manifest, so they never see partial output from a failed writer.
"""

import hashlib
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from rentalscope.errors import MissingInputError
from rentalscope.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CommitLog:
    """An append-only commit log for a single-writer store."""

    spark: SparkSession
    folder: str

    @staticmethod
    def new_part(prefix: str) -> str:
        """Generate a unique data folder name. Manifests use relative names, so a store can move."""
        return f"{prefix}-{uuid.uuid4().hex[:16]}"

    def location(self, part_name: str) -> str:
        """Return the full path of the data folder ``part_name``."""
        return f"{self.folder}/{part_name}"

    def latest(self) -> dict | None:
        """Return the latest manifest, or None if the store has no commits."""
        return self._last_of("*")

    def find(self, name: str) -> dict | None:
        """Return the latest manifest committed under ``name``, or None if there is none."""
        return self._last_of(_hash_name(name))

    def commit(self, name: str, manifest: dict) -> dict:
        """Append ``manifest`` to the log as the latest commit and return it."""
        commit_number = len(self._manifests("*"))
        location = (
            f"{self.folder}/_commits/{commit_number:012d}-{_hash_name(name)}.json"
        )
        files.write_json_atomic(self.spark, location, {**manifest, "name": name})
        return manifest

    def _manifests(self, hash_pattern: str) -> list[str]:
        return files.glob_paths(
            self.spark, f"{self.folder}/_commits/[0-9]*-{hash_pattern}.json"
        )

    def _last_of(self, hash_pattern: str) -> dict | None:
        manifest_paths = self._manifests(hash_pattern)
        return (
            files.read_json(self.spark, max(manifest_paths)) if manifest_paths else None
        )


@dataclass(frozen=True)
class Versions:
    """A versioned store for outputs that are replaced atomically as a unit.

    Published versions are immutable, so a reader can keep using one while the next is written and
    published.
    """

    spark: SparkSession
    folder: str

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a new version folder and commit it as the current version on success.

        On failure the previous version stays current, and no cleanup is needed before a retry.
        """
        version = self._log.new_part("version")
        try:
            yield self._log.location(version)
            previous_version = (self._log.latest() or {}).get("version")
            self._log.commit(
                version, {"version": version, "replaced": previous_version}
            )
        except Exception as exc:
            log.error(
                "Publishing to %s failed, and nothing was replaced: %s",
                self.folder,
                exc,
            )
            raise

    def current(self) -> str | None:
        """Return the current version's folder, or None if nothing has been published."""
        manifest = self._log.latest()
        return manifest and self._log.location(manifest["version"])

    def roll_back(self) -> None:
        """Roll back to the version that the current one replaced."""
        if not (previous_version := (self._log.latest() or {}).get("replaced")):
            raise MissingInputError(
                f"No earlier version at {self.folder} to roll back to."
            )
        self._log.commit(previous_version, self._log.find(previous_version))

    def superseded(self) -> list[str]:
        """List old and uncommitted versions, for a retention policy to delete between publishes."""
        current_version = (self._log.latest() or {}).get("version")
        version_paths = files.glob_paths(self.spark, f"{self.folder}/version-*")
        return [
            path for path in version_paths if path.rpartition("/")[2] != current_version
        ]

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.folder)


def _hash_name(name: str) -> str:
    return hashlib.sha256(name.encode()).hexdigest()[:32]
