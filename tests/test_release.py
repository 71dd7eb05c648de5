"""Release predictions checked against SQL and a reference forward pass, plus failure handling."""

from dataclasses import replace
from datetime import datetime

import pytest

from rentalscope import cli
from rentalscope import domain as d
from rentalscope.errors import InvalidModelError, MissingInputError
from rentalscope.operators.encoding import InputSlot, get_input_scales
from rentalscope.plans.release import ReleaseStore
from rentalscope.queries import inputs, serving_sql
from rentalscope.sources import tables
from rentalscope.sources.models import ModelVersion
from tests.support import assert_same_rows, collect_records, run_sql
from tests.test_publishing import failure_at
from tests.test_scoring import probabilities_to_classes, predict_probabilities

PROFILE_FIELDS = "film_found", "customer_found", d.FILM_RENTALS, d.CUSTOMER_RENTALS


def compute_expected_responses(data_dir, model_no, stored_before="2999-01-01"):
    history_sql = f"SELECT * FROM main.nested_rentals WHERE stored_at < '{stored_before} 00:00:00+00'"
    forms_sql = (
        f"WITH nested_rentals AS ({history_sql}) {serving_sql.FILL_FORM_REQUESTS}"
    )
    forms = run_sql(data_dir, forms_sql)
    (model,) = run_sql(
        data_dir, f"SELECT * FROM saved_models WHERE model_no = {model_no}"
    )
    predictions = [
        (probabilities_to_classes(p), p.max(axis=1))
        for p in predict_probabilities(model, forms).values()
    ]
    return [
        {
            d.REQUEST_ID: form[d.REQUEST_ID],
            "model_no": model_no,
            **{name: form[name] for name in PROFILE_FIELDS},
            "predicted": [int(classes[i]) for classes, _ in predictions],
            "confidence": [float(confidences[i]) for _, confidences in predictions],
        }
        for i, form in enumerate(forms)
    ]


@pytest.fixture(scope="module")
def models(spark, small_dir):
    return list(inputs.saved_models(spark, small_dir))


def test_release_is_replaced_atomically(spark, small_dir, models, tmp_path):
    store = ReleaseStore(spark, str(tmp_path))
    source = tables.NESTED_RENTALS.location(small_dir)
    store.publish(source, models[0], datetime(2024, 7, 1))
    first_release = store.load()
    for path_fragment in (
        "peliculas",
        "clientes",
        "modelo_principal",
        "scalers",
        "_commits",
    ):
        with failure_at(path_fragment):
            store.publish(source, models[-1])
        loaded = store.load()
        assert (loaded.model.number, loaded.listings) == (1, first_release.listings)
        assert loaded.scales == get_input_scales(models[0].inputs)

    store.publish(source, models[-1])
    forms_df = tables.FORM_REQUESTS.load(spark, small_dir)
    assert_same_rows(
        store.load().answer(forms_df), compute_expected_responses(small_dir, 5)
    )
    assert_same_rows(
        first_release.answer(forms_df),
        compute_expected_responses(small_dir, 1, "2024-07-01"),
    )


def test_release_without_rentals_scores_with_defaults(spark, small_dir, tmp_path):
    rentals_path, model_path, forms_path = (
        table.location(small_dir)
        for table in (tables.NESTED_RENTALS, tables.SAVED_MODELS, tables.FORM_REQUESTS)
    )
    publish_cmd = f"publish-release --source {rentals_path} --model {model_path} --stored-before 1990-01-01"
    score_cmd = f"score-forms --source {forms_path} --output {tmp_path}"
    exit_codes = [
        cli.main([*c.split(), "--release", str(tmp_path)])
        for c in (score_cmd, publish_cmd, score_cmd)
    ]
    assert (
        exit_codes == [1, 0, 0] and len(list(tmp_path.glob("answers/version-*"))) == 1
    )
    responses = collect_records(
        ReleaseStore(spark, str(tmp_path)).score_forms(forms_path, str(tmp_path))
    )
    assert not any(
        response["film_found"] or response["customer_found"] for response in responses
    )
    assert_same_rows(responses, compute_expected_responses(small_dir, 1, "1990-01-01"))


def test_publish_rejects_model_with_unsupported_inputs(
    spark, small_dir, models, tmp_path
):
    invalid_model = replace(
        models[0], inputs=(InputSlot("weather"), *models[0].inputs[1:])
    )
    with pytest.raises(InvalidModelError, match="weather"):
        ReleaseStore(spark, str(tmp_path)).publish(
            tables.NESTED_RENTALS.location(small_dir), invalid_model
        )
    assert not list(tmp_path.iterdir())


def test_load_raises_for_missing_or_incomplete_release(spark, models, tmp_path):
    store = ReleaseStore(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="No complete release"):
        store.load()
    with store.versions.publishing() as folder:
        ModelVersion(spark, folder).save_main(models[0])
    with pytest.raises(MissingInputError, match="listing of peliculas"):
        store.load()
