"""Write/read round trips for datasets, models, documents and versioned tables."""

import csv
import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from rentalscope import runtime
from rentalscope.errors import InvalidModelError, RentalScopeError
from rentalscope.learning.model import Model
from rentalscope.queries import inputs
from rentalscope.runtime import create_local_df
from rentalscope.sources.models import ModelStore, SavedModels
from rentalscope.sources.sinks import replace_partition
from rentalscope.sources.versioned import VersionedTable, keep_latest_by
from tests.support import column, collect_records


def test_failed_write_preserves_existing_partition(spark, tmp_path):
    replace_partition(spark.range(3), str(tmp_path), "part", "a")
    failing_df = spark.range(5).withColumn("id", F.col("id") / (F.col("id") - 4))
    with pytest.raises(PySparkException):
        replace_partition(failing_df, str(tmp_path), "part", "a")
    assert column(spark.read.parquet(str(tmp_path)), "id", "id") == [0, 1, 2]


def test_empty_dataframe_clears_only_target_partition(spark, tmp_path):
    for partition, num_rows in (("a", 3), ("b", 2), ("a", 0)):
        assert (
            replace_partition(spark.range(num_rows), str(tmp_path), "part", partition)
            == num_rows
        )
    assert column(spark.read.parquet(str(tmp_path)), "part", "id") == ["b", "b"]


def test_models_round_trip_and_new_version_replaces_main_model(
    spark, tmp_path, small_dir
):
    base_model, _, _, fast_model, _ = inputs.saved_models(spark, small_dir)
    store = ModelStore(spark, str(tmp_path))
    with store.new_version() as version:
        version.save_main(base_model)
    with store.new_version() as version:
        version.save_main(fast_model)
        version.save_candidates([base_model, fast_model])
    (main_model,) = SavedModels(spark, store.current().main_model)
    assert (main_model.number, main_model.name, main_model.inputs) == (
        4,
        "Rapida",
        fast_model.inputs,
    )
    np.testing.assert_array_equal(main_model.weights, fast_model.weights)
    names = sorted(path.name for path in Path(store.current().folder).glob("[a-z]*"))
    assert names == [
        "modelo_principal",
        "modelo_v1_base",
        "modelo_v4_rapida",
        "scalers.json",
    ]


@pytest.mark.parametrize(
    "damage",
    [
        lambda record: record.update(inputs=None),
        lambda record: record["inputs"].pop(),
        lambda record: record["inputs"][0].update(spread=None),
        lambda record: record["inputs"][0].update(spread=0.0),
        lambda record: record["layers"].pop(),
        lambda record: record["layers"][0].update(gamma=None),
        lambda record: record["heads"].pop(),
    ],
)
def test_invalid_model_record_is_rejected(spark, small_dir, damage):
    record = inputs.serving_model(spark, small_dir).to_record()
    damage(record)
    with pytest.raises(InvalidModelError):
        Model.from_record(record)


def test_versioned_table_upserts_idempotently_and_writes_snapshots(spark, tmp_path):
    schema = "key string, value int"
    table = VersionedTable(
        spark, str(tmp_path), keep_latest_by("key"), schema, changes_per_snapshot=2
    )

    def commit_and_read(version, **changes):
        table.commit(version, create_local_df(spark, changes.items(), schema))
        return {row["key"]: row["value"] for row in collect_records(table.read())}

    assert table.latest_version() is None
    assert commit_and_read(0, a=1, b=1) == {"a": 1, "b": 1}
    assert commit_and_read(9, b=None, c=2) == {"a": 1, "b": None, "c": 2}
    assert commit_and_read(9, a=99) == {"a": 1, "b": None, "c": 2}
    # Simulate an interrupted write: data files exist but the success marker does not.
    uncommitted_dir = tmp_path / "version=10" / "kind=changes"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_text("cut off")
    assert table.latest_version() == 9 and table.read().count() == 3
    assert commit_and_read(10, a=3) == {"a": 3, "b": None, "c": 2}
    assert len(table.superseded()) == 3
    assert commit_and_read(11, c=4) == {"a": 3, "b": None, "c": 4}


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get(runtime.CHECKPOINT_DIR_KEY) in runtime.new_scratch_folder(
        spark, "anything"
    )


def test_local_checkpoint_fallback_is_rejected_on_a_cluster():
    with pytest.raises(RentalScopeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime._local_checkpoint_folder("yarn")


def test_overlapping_session_settings_restore_original_config(spark):
    first, second = (runtime.session_settings(spark, {"some.setting": v}) for v in "ab")
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("some.setting") == "b"
    assert spark.conf.get("some.setting", None) is None
