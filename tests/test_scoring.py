"""Scoring, evaluation and explanations checked against a reference NumPy forward pass."""

import itertools
import math
import shutil
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rentalscope import domain as d
from rentalscope.learning import scoring
from rentalscope.operators.requests import validate
from rentalscope.queries import evaluation, features_sql, inputs, serving, serving_sql
from rentalscope.runtime import create_local_df
from rentalscope.sources import tables
from tests.support import assert_same_rows, collect_records, run_sql, write_table


def predict_probabilities(model, requests):
    """Return each request's class probabilities by task, given a ``saved_models`` row."""
    genres = sorted(
        i["feature"][4:] for i in model["inputs"] if i["feature"].startswith("cat_")
    )

    def vectorize(request):
        genre = request["genero"]
        rating = request["clasificacion"]
        raw = {**request, f"cat_{genre}": 1, f"clas_{rating}": 1}
        raw["id_genero"] = genres.index(genre) if genre in genres else 0
        return [
            (raw.get(i["feature"], 0) - i["center"]) / i["spread"]
            for i in model["inputs"]
        ]

    x = np.array([vectorize(request) for request in requests])
    for layer in model["layers"]:
        activations = np.maximum(x @ np.array(layer["kernel"]) + layer["bias"], 0)
        std = np.sqrt(np.array(layer["moving_variance"]) + 0.001)
        x = layer["gamma"] * (activations - layer["moving_mean"]) / std + layer["beta"]
    probs_by_task = {}
    for head in model["heads"]:
        logits = x @ np.array(head["kernel"]) + head["bias"]
        if logits.shape[1] == 1:
            positive_prob = np.exp(-np.logaddexp(0, -logits))
            probs_by_task[head["task"]] = np.hstack([1 - positive_prob, positive_prob])
        else:
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            probs_by_task[head["task"]] = exp_logits / exp_logits.sum(
                axis=1, keepdims=True
            )
    return {task: probs_by_task[task] for task in d.LABELS}


def probabilities_to_classes(probabilities):
    is_binary = probabilities.shape[1] == 2
    return (
        (probabilities[:, 1] >= 0.5).astype(int)
        if is_binary
        else probabilities.argmax(axis=1)
    )


def build_prediction_rows(model, requests, *passthrough_cols):
    classes = {
        task: probabilities_to_classes(p).tolist()
        for task, p in predict_probabilities(model, requests).items()
    }
    return [
        {
            **{name: request[name] for name in passthrough_cols},
            **{task: classes[task][i] for task in d.LABELS},
        }
        for i, request in enumerate(requests)
    ]


@pytest.fixture(scope="module")
def models(odd_dir):
    return run_sql(odd_dir, "SELECT * FROM saved_models ORDER BY model_no")


@pytest.fixture(scope="module")
def requests(odd_dir):
    return run_sql(odd_dir, f"{serving_sql.VALIDATE_REQUESTS} ORDER BY request_id")


@pytest.fixture(scope="module")
def accepted(requests):
    return [request for request in requests if request["accepted"]]


@pytest.fixture(scope="module")
def outputs(models, accepted):
    """Return (request ID, task, probabilities, predicted class) per valid request and task."""
    return [
        (request[d.REQUEST_ID], task, p, predicted)
        for task, task_probs in predict_probabilities(models[0], accepted).items()
        for request, p, predicted in zip(
            accepted,
            task_probs.tolist(),
            probabilities_to_classes(task_probs).tolist(),
            strict=True,
        )
    ]


@pytest.fixture(scope="module")
def history(odd_dir):
    aliases = "categoria_nombre AS genero, pelicula_clasificacion AS clasificacion"
    return run_sql(
        odd_dir, f"SELECT *, {aliases} FROM ({features_sql.BASE_DATASET}) ORDER BY 1"
    )


@pytest.fixture(scope="module")
def truth(history):
    return {task: np.array([rental[task] for rental in history]) for task in d.LABELS}


def compute_prediction_hits(model, rentals, labels):
    """Return a boolean (task, rental) array marking the correct predictions."""
    return np.array(
        [
            probabilities_to_classes(p) == labels[task]
            for task, p in predict_probabilities(model, rentals).items()
        ]
    )


def test_request_probabilities(spark, odd_dir, outputs):
    expected = [
        {"request_id": request_id, "task": task, "class_id": k, "probability": p[k]}
        for request_id, task, p, _ in outputs
        for k in ([1] if len(p) == 2 else range(3))
    ]
    assert_same_rows(serving.predict_request_probabilities(spark, odd_dir), expected)


def test_decoded_predictions(spark, odd_dir, outputs):
    binary_rows, multiclass_rows = [], []
    for request_id, task, p, predicted in outputs:
        key = {"request_id": request_id, "task": task}
        label = d.PREDICTION_TEXTS[task][predicted]
        if len(p) == 2:
            binary_rows.append({**key, "probabilidad": 100 * p[1], "etiqueta": label})
        else:
            class_probs = {"p0": p[0], "p1": p[1], "p2": p[2]}
            multiclass_rows.append(
                {**key, **class_probs, "ganador": predicted, "etiqueta": label}
            )
    assert_same_rows(serving.decode_binary_answers(spark, odd_dir), binary_rows)
    assert_same_rows(serving.decode_class_answers(spark, odd_dir), multiclass_rows)


def test_ties_resolve_to_positive_for_binary_and_lowest_class_for_multiclass(spark):
    tied_probs = [[0.5, 0.5]] * 4 + [[0.2, 0.4, 0.4]] * 4
    scored_df = create_local_df(
        spark, [(tied_probs,)], "probabilities array<array<double>>"
    )
    binary, multiclass = scored_df.select(
        *map(scoring.answer, (d.HIGH_REVENUE, d.PRICE_BAND))
    ).first()
    assert tuple(binary) == (50.0, "SÍ (Ingreso Alto)")
    assert tuple(multiclass) == ([0.2, 0.4, 0.4], 1, "Estándar ($1.00 - $3.00)")


def test_every_request_returns_predictions_or_an_error(
    spark, odd_dir, requests, outputs
):
    labels = {
        (request_id, task): d.PREDICTION_TEXTS[task][predicted]
        for request_id, task, _, predicted in outputs
    }
    responses = collect_records(
        serving.score_request_batch(spark, odd_dir), d.REQUEST_ID
    )
    for request, response in zip(requests, responses, strict=True):
        assert (
            response["accepted"] == request["accepted"] == (response["error"] is None)
        )
        for task in d.LABELS:
            assert response[task] == labels.get((request[d.REQUEST_ID], task))


def test_probabilities_sum_to_one_when_inputs_overflow(spark, small_dir):
    body = '{"ingreso": 1.7e308, "duracion_alquiler": -1.7e308, "pelicula_precio_renta": 1.7e308}'
    request_df = validate(
        create_local_df(spark, [(1, body)], "request_id bigint, body string")
    )
    scored_df = scoring.score(request_df, inputs.serving_model(spark, small_dir))
    assert [sum(p) for p in scored_df.first().probabilities] == pytest.approx([1] * 8)


def test_form_predictions(spark, odd_dir, models):
    forms = run_sql(odd_dir, serving_sql.FILL_FORM_REQUESTS)
    expected = build_prediction_rows(
        models[0], forms, d.REQUEST_ID, "film_found", "customer_found"
    )
    assert_same_rows(serving.score_form_requests(spark, odd_dir), expected)


def test_history_predictions(spark, odd_dir, models, history):
    expected = build_prediction_rows(models[0], history, d.RENTAL_ID)
    assert_same_rows(evaluation.predict_rental_history(spark, odd_dir), expected)


def test_accuracy_and_loss_per_model(spark, odd_dir, models, history, truth):
    expected = []
    for model in models:
        losses = [
            -np.log(p[np.arange(len(p)), truth[task]].clip(1e-7, 1 - 1e-7)).mean()
            for task, p in predict_probabilities(model, history).items()
        ]
        accuracies = compute_prediction_hits(model, history, truth).mean(axis=1)
        metrics = [*zip(d.LABELS, accuracies, losses, strict=True)]
        for task, accuracy, loss in [
            *metrics,
            ("total", accuracies.mean(), sum(losses)),
        ]:
            key = {"model_no": model["model_no"], "task": task}
            expected.append(
                {**key, "n": len(history), "accuracy": accuracy, "loss": loss}
            )
    assert_same_rows(evaluation.evaluate_saved_models(spark, odd_dir), expected)


def test_models_are_ranked_by_correct_predictions(
    spark, odd_dir, models, history, truth
):
    correct_counts = {
        m["model_no"]: int(compute_prediction_hits(m, history, truth).sum())
        for m in models
    }
    ranking = collect_records(evaluation.select_best_model(spark, odd_dir), "place")
    assert [(row["model_no"], row["correct"]) for row in ranking] == Counter(
        correct_counts
    ).most_common()
    assert [row["is_best"] for row in ranking] == [True, False, False, False, False]


def test_evaluation_handles_many_models(spark, small_dir, tmp_path):
    model_rows = run_sql(
        small_dir, "SELECT * EXCLUDE (model_no) FROM saved_models WHERE model_no = 4"
    )
    write_table(tables.SAVED_MODELS, tmp_path, model_rows * 101)
    shutil.copy(tables.RENTALS.location(small_dir), tmp_path)
    totals = collect_records(
        evaluation.evaluate_saved_models(spark, str(tmp_path)).where("task = 'total'")
    )
    assert sorted(row["model_no"] for row in totals) == list(range(1, 102))
    assert [row["accuracy"] for row in totals] == pytest.approx(
        [totals[0]["accuracy"]] * 101
    )


def test_confusion_matrices_and_f1_scores(spark, odd_dir, models, history, truth):
    expected_cells, expected_scores = [], []
    for task, p in predict_probabilities(models[0], history).items():
        confusion = Counter(
            zip(truth[task].tolist(), probabilities_to_classes(p).tolist(), strict=True)
        )
        for (actual, predicted), count in confusion.items():
            cell = {"task": task, "actual": actual, "predicted": predicted}
            expected_cells.append(cell | {"rentals": count})
        rows = []
        for k in range(p.shape[1]):
            actual = int((truth[task] == k).sum())
            predicted = int((probabilities_to_classes(p) == k).sum())
            true_positives = confusion[k, k]
            rows.append(
                {"task": task, "class_id": k}
                | {"actual": actual, "predicted": predicted, "hits": true_positives}
                | {
                    "precision": true_positives / (predicted or 1),
                    "recall": true_positives / (actual or 1),
                }
                | {"f1": 2 * true_positives / (actual + predicted or 1)}
            )
        expected_scores += [
            row | {"macro_f1": np.mean([r["f1"] for r in rows])} for row in rows
        ]
    assert_same_rows(evaluation.confusion_matrices(spark, odd_dir), expected_cells)
    assert_same_rows(evaluation.class_f1_scores(spark, odd_dir), expected_scores)


def test_auc_equals_fraction_of_concordant_pairs(
    spark, as_if_large, odd_dir, models, history, truth
):
    expected = []
    for task in d.BINARY_LABELS:
        scores = predict_probabilities(models[0], history)[task][:, 1].round(6)
        margins = np.subtract.outer(scores[truth[task] == 1], scores[truth[task] == 0])
        counts = dict(zip(("positives", "negatives"), margins.shape, strict=True))
        expected.append(
            {"task": task, **counts, "auc": (np.sign(margins).mean() + 1) / 2}
        )
    assert_same_rows(evaluation.binary_task_auc(spark, odd_dir), expected)


def test_calibration(spark, odd_dir, models, history, truth):
    expected = []
    for task in d.BINARY_LABELS:
        scores = predict_probabilities(models[0], history)[task][:, 1]
        bin_ids = np.digitize(scores, np.arange(1, 10) / 10)
        for bin_id, count in Counter(bin_ids.tolist()).items():
            expected.append(
                {"task": task, "band": bin_id, "rentals": count}
                | {"mean_probability": scores[bin_ids == bin_id].mean()}
                | {"positive_share": truth[task][bin_ids == bin_id].mean()}
            )
    assert_same_rows(evaluation.probability_calibration(spark, odd_dir), expected)


def test_shapley_values_match_brute_force(spark, odd_dir, models, accepted):
    fields = list(d.REQUEST_DEFAULTS)
    coalitions = list(itertools.product((0, 1), repeat=len(fields)))
    by_override_count = {
        sum(r[f] != v for f, v in d.REQUEST_DEFAULTS.items()): r for r in accepted
    }
    assert {0, 9, 10, 11, 12} < set(by_override_count)
    sampled_requests = by_override_count.values()
    is_sampled = F.col(d.REQUEST_ID).isin(
        [request[d.REQUEST_ID] for request in sampled_requests]
    )
    result_df = serving.explain_predictions(spark, odd_dir).where(is_sampled)

    expected = []
    for request in sampled_requests:
        variants = [
            d.REQUEST_DEFAULTS
            | {f: request[f] for f in itertools.compress(fields, mask)}
            for mask in coalitions
        ]
        task_probs = [
            p[:, probabilities_to_classes(p)[-1]]
            for p in predict_probabilities(models[0], variants).values()
        ]
        coalition_values = dict(zip(coalitions, np.transpose(task_probs), strict=True))
        for i, field in enumerate(fields):
            shapley_values = sum(
                (coalition_values[(*s[:i], 1, *s[i + 1 :])] - coalition_values[s])
                / (12 * math.comb(11, sum(s)))
                for s in coalitions
                if not s[i]
            )
            values_by_task = dict(zip(d.LABELS, shapley_values, strict=True))
            expected.append(
                {"request_id": request[d.REQUEST_ID], "field": field, **values_by_task}
            )
    assert_same_rows(result_df, expected)


def test_shapley_values_are_additive_and_zero_for_defaults(
    spark, odd_dir, models, accepted, outputs
):
    shapley_pdf = pd.DataFrame(
        collect_records(serving.explain_predictions(spark, odd_dir))
    )
    shapley_pdf = shapley_pdf.set_index([d.REQUEST_ID, "field"])
    assert len(shapley_pdf) == 12 * len(accepted)
    totals = shapley_pdf.groupby(d.REQUEST_ID).sum()
    baseline = predict_probabilities(models[0], [d.REQUEST_DEFAULTS])
    for request_id, task, p, predicted in outputs:
        delta = p[predicted] - baseline[task][0, predicted]
        assert totals[task][request_id] == pytest.approx(delta, abs=1e-9)
    default_field_keys = [
        (request[d.REQUEST_ID], field)
        for request in accepted
        for field, default in d.REQUEST_DEFAULTS.items()
        if request[field] == default
    ]
    assert not shapley_pdf.loc[default_field_keys].to_numpy().any()
