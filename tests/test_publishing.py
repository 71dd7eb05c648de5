"""Atomic publishing: a failed write leaves the previous models, listings or responses intact."""

from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from rentalscope.errors import MissingInputError
from rentalscope.operators.encoding import get_input_scales
from rentalscope.operators.scaling import scales_from_bounds
from rentalscope.plans import serving
from rentalscope.queries import inputs
from rentalscope.sources import files, tables
from rentalscope.sources.commits import Versions
from rentalscope.sources.models import load_serving_model
from tests.support import assert_same_rows, collect_records


@contextmanager
def failure_at(path_fragment):
    """Inject and expect an ``OSError`` after a write to a path containing ``/<path_fragment>``."""

    def inject_failure(write_fn):
        def wrapper(owner, location, *args, **kwargs):
            write_fn(owner, location, *args, **kwargs)
            if f"/{path_fragment}" in location:
                raise OSError("made up for the test")

        return wrapper

    targets = (
        (DataFrameWriter, "parquet"),
        (DataFrameWriter, "json"),
        (files, "write_json"),
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="made up"):
        for owner, name in targets:
            patch.setattr(owner, name, inject_failure(getattr(owner, name)))
        yield


def assert_serving_model(store, model):
    version = store.current()
    (record,) = version.load_report()["modelos"]
    assert (
        version.load_report()["mejor_modelo"] == version.load_main().name == model.name
    )
    assert version.load_scales() == get_input_scales(model.inputs)
    for location in (record["location"], store.folder):
        assert load_serving_model(store.spark, location).name == model.name


def test_rollback_restores_previous_version_and_lists_superseded_versions(
    spark, tmp_path
):
    store = Versions(spark, str(tmp_path))
    folders = []
    for _ in range(3):
        with store.publishing() as folder:
            Path(folder).mkdir()
            folders.append(folder)
    for expected in reversed(folders[:2]):
        store.roll_back()
        assert store.current() == expected
    assert sorted(store.superseded()) == sorted(
        f"file:{folder}" for folder in folders[1:]
    )
    with pytest.raises(MissingInputError, match="No earlier version"):
        store.roll_back()


def test_failed_publish_preserves_both_listings(spark, small_dir, medium_dir, tmp_path):
    store = serving.Listings(spark, str(tmp_path))
    store.publish(tables.NESTED_RENTALS.location(small_dir))
    original_df = store.current().entries()
    original_rows = collect_records(original_df)
    for path_fragment in (
        serving.FILM_LISTING.name,
        serving.CUSTOMER_LISTING.name,
        "_commits",
    ):
        with failure_at(path_fragment):
            store.publish(tables.NESTED_RENTALS.location(medium_dir))
        assert_same_rows(store.current().entries(), original_rows)

    assert store.publish(tables.NESTED_RENTALS.location(medium_dir))
    assert store.current().entries().count() > 5 * len(original_rows)
    assert_same_rows(original_df, original_rows)


def test_failed_scoring_job_preserves_previous_responses(
    spark, small_dir, medium_dir, tmp_path
):
    def score(data_dir):
        source, model = (
            t.location(data_dir) for t in (tables.SCORE_REQUESTS, tables.SAVED_MODELS)
        )
        return collect_records(
            serving.score_requests(spark, source, model, str(tmp_path))
        )

    original_rows = score(small_dir)
    with failure_at("version-"):
        score(medium_dir)
    assert_same_rows(serving.read_responses(spark, str(tmp_path)), original_rows)
