"""Incremental refresh: upsert newly stored rentals into a saved base dataset."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalscope import domain as d
from rentalscope.operators import features
from rentalscope.runtime import materialize, spread
from rentalscope.sources.datasets import BASE_SCHEMA
from rentalscope.sources.versioned import VersionedTable, keep_latest_by

CHANGE_TYPE = "change"
NEW = "new"
RELABELLED = "relabelled"
SAME = "same"

_SCHEMA = f"{BASE_SCHEMA}, {CHANGE_TYPE} string"
_OLD_LABELS = "old_labels"


@dataclass(frozen=True)
class IncrementalBaseDataset:
    """A versioned base dataset in ``folder`` that records how the latest merge changed each row.

    Counts, genre codes and thresholds depend on the full history, so a few new rentals affect
    nearly every row. Each merge therefore writes a full snapshot alongside the version it reads.
    Until that write succeeds, readers and retries see the previous version.
    """

    spark: SparkSession
    folder: str

    @property
    def table(self) -> VersionedTable:
        """The underlying versioned table."""
        return VersionedTable(
            self.spark, self.folder, keep_latest_by(d.RENTAL_ID), _SCHEMA
        )

    def read(self) -> DataFrame:
        """Read the base dataset with its ``CHANGE_TYPE`` column: new, relabelled or same labels."""
        return self.table.read()

    def merge(self, rentals: DataFrame) -> bool:
        """Upsert clean rentals by id. If nothing changed, write no version and return False."""
        version = self.table.latest_version()
        if version is None:
            merged_df = _as_inserts(rentals)
        else:
            existing_df = self.read().select(
                *d.CLEAN_COLUMNS, _pack_labels().alias(_OLD_LABELS)
            )
            upserts_df = _find_changed_rentals(rentals, existing_df)
            if upserts_df.isEmpty():
                return False
            updates_df = upserts_df.filter(F.col(_OLD_LABELS).isNotNull())
            if not updates_df.isEmpty():
                existing_df = materialize(
                    existing_df.join(updates_df, d.RENTAL_ID, "left_anti")
                )
            merged_df = existing_df.unionByName(upserts_df)

        old_labels = F.col(_OLD_LABELS)
        change_type = (
            F.when(old_labels.isNull(), NEW)
            .when(old_labels == _pack_labels(), SAME)
            .otherwise(RELABELLED)
        )
        # Carry the old labels through the rebuild to avoid joining two full datasets.
        rebuilt_df = features.build_base_dataset(
            merged_df, keep=[change_type.alias(CHANGE_TYPE)]
        )
        # Sort by film so that the repeated title and cast values compress well.
        sorted_df = spread(rebuilt_df).sortWithinPartitions(d.FILM)
        self.table.commit_snapshot(0 if version is None else version + 1, sorted_df)
        return True


def _pack_labels() -> Column:
    """Pack all labels into the digits of one integer, which is cheaper to shuffle than an array."""
    radix = max(d.CLASS_COUNTS.values()) + 1
    return sum(
        F.zeroifnull(F.col(name) + 1) * radix**position
        for position, name in enumerate(d.LABELS)
    )


def _as_inserts(rentals: DataFrame) -> DataFrame:
    return rentals.select(
        *d.CLEAN_COLUMNS, F.lit(None).cast("bigint").alias(_OLD_LABELS)
    )


def _find_changed_rentals(rentals: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the new and modified rentals, with their old labels (null for new rentals)."""
    # Join on ids first, so that full rows are shuffled only if many of them already exist.
    matched_ids = materialize(
        existing_df.join(rentals, d.RENTAL_ID, "left_semi").select(d.RENTAL_ID)
    )
    if matched_ids.isEmpty():
        return _as_inserts(rentals)
    matched_df = materialize(existing_df.join(matched_ids, d.RENTAL_ID, "left_semi"))
    matched_df = matched_df.select(
        d.RENTAL_ID, F.struct(*d.CLEAN_COLUMNS).alias("old"), _OLD_LABELS
    )
    return materialize(
        rentals.select(*d.CLEAN_COLUMNS)
        .join(matched_df, d.RENTAL_ID, "left")
        .filter(~F.struct(*d.CLEAN_COLUMNS).eqNullSafe(F.col("old")))
        .drop("old")
    )
