"""Shapley attributions for each request field, using the default request as the baseline.

The value of a coalition of fields is the probability of the class predicted for the full request,
with all other fields reset to their defaults. Fields already at their defaults affect no coalition
value and are skipped. Because the first layer is linear, a coalition's pre-activations are the sum
of per-field contributions.

Coalitions that differ only in a request's weak (lowest-contribution) fields form a group. Within a
group, most first-layer units are always active or always inactive, so only the remaining unstable
units need to be evaluated per coalition.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentalscope import domain as d
from rentalscope.learning.model import Model, to_matrix
from rentalscope.learning.network import ROWS_PER_STEP, Predictor, Topology
from rentalscope.operators.encoding import (
    FEATURES,
    RATING_PREFIX,
    build_request_features,
)
from rentalscope.runtime import create_local_df

FIELDS = tuple(d.REQUEST_DEFAULTS)

_COLUMNS = {
    d.REQUEST_ID: "bigint",
    "field": "string",
    **dict.fromkeys(d.LABELS, "double"),
}

# Maximum total coalitions per block of requests, to bound memory usage.
_SETS_PER_BLOCK = 2**16

# Number of fields that vary within a group, and the minimum changed fields for grouping to help.
_WEAK_FIELDS, _FEWEST_CHANGES = 6, 9
# Grouping adds terms that cancel out, which loses precision for contributions above this magnitude.
_LARGEST_CONTRIBUTION = 1e3
# Log odds are clipped to this magnitude to avoid overflow.
_SURE_LOG_ODDS = 700


def explain(requests: DataFrame, model: Model) -> DataFrame:
    """Return one row per valid request and field, with the exact Shapley value for each task.

    All coalitions of a request's non-default fields (at most 4,096) are scored in double precision.
    """
    features = build_request_features(model.inputs).alias(FEATURES)
    default_request_df = create_local_df(
        requests.sparkSession,
        [d.REQUEST_DEFAULTS.values()],
        requests[list(FIELDS)].schema.toDDL(),
    )
    source_fields = [_get_request_field(slot.feature) for slot in model.inputs]
    explain_batches = partial(
        _explain_batches,
        model.topology,
        model.weights,
        np.array(default_request_df.select(features).first()[0]),
        np.array(
            [
                [source_field == field for source_field in source_fields]
                for field in FIELDS
            ]
        ),
    )
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _COLUMNS.items())
    return requests.select(d.REQUEST_ID, features).mapInArrow(explain_batches, schema)


def _get_request_field(feature: str) -> str:
    if feature in d.FEATURE_SPECS:
        return feature
    return d.REQUEST_RATING if feature.startswith(RATING_PREFIX) else d.REQUEST_GENRE


def _build_coalitions(num_players: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the coalition membership matrix and the signed Shapley weights by coalition and player.

    The membership matrix has a leading column of ones that represents the default request.
    """
    membership = (np.arange(2**num_players)[:, None] >> np.arange(num_players)) & 1
    num_others = membership.sum(axis=1, keepdims=True) - membership
    size_weights = np.array(
        [
            1 / (num_players * math.comb(num_players - 1, size))
            for size in range(num_players)
        ]
    )
    return (
        np.insert(np.float64(membership), 0, 1, axis=1),
        (2 * membership - 1) * size_weights[num_others],
    )


def _explain_batches(
    topology: Topology,
    weights: np.ndarray,
    default: np.ndarray,
    field_masks: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    predictor = Predictor(topology, weights)
    coalition_tables = [
        _build_coalitions(num_players) for num_players in range(len(FIELDS) + 1)
    ]

    for ids, vectors in (batch.columns for batch in batches):
        features = to_matrix(vectors, len(default))
        predicted = topology.predicted(predictor.probabilities(features))
        is_changed = (features != default) @ field_masks.T
        field_effects = (
            ((features - default) * mask) @ predictor.kernels[0] for mask in field_masks
        )
        effect_norms = np.transpose(
            [np.abs(effect).sum(axis=1) for effect in field_effects]
        )
        field_order = np.lexsort([effect_norms, is_changed])
        shapley_values = np.zeros((*predicted.shape, len(FIELDS)))
        for num_changed, (coalitions, shapley_weights) in enumerate(coalition_tables):
            matching_rows = np.flatnonzero(is_changed.sum(axis=1) == num_changed)
            block_size = min(_SETS_PER_BLOCK // len(coalitions), ROWS_PER_STEP)
            for rows in (
                matching_rows[i : i + block_size]
                for i in range(0, len(matching_rows), block_size)
            ):
                changed_fields = field_order[rows, len(FIELDS) - num_changed :]
                deltas = (
                    field_masks[changed_fields] * (features[rows] - default)[:, None]
                )
                contributions = (
                    np.insert(deltas, 0, default, axis=1) @ predictor.kernels[0]
                )
                values = _compute_coalition_values(
                    predictor, coalition_tables, contributions, predicted[:, rows]
                )
                shapley_values[:, rows[:, None], changed_fields] = (
                    values @ shapley_weights
                )
        keys = np.repeat(ids.to_numpy(), len(FIELDS)), pa.array(
            FIELDS * len(ids), pa.string()
        )
        yield pa.record_batch(
            [*keys, *shapley_values.reshape(len(shapley_values), -1)],
            names=list(_COLUMNS),
        )


def _compute_coalition_values(
    predictor: Predictor,
    coalition_tables: Sequence[tuple],
    contributions: np.ndarray,
    predicted: np.ndarray,
) -> np.ndarray:
    """Return the probability of the ``predicted`` class, indexed by task, request and coalition."""
    num_changed = contributions.shape[1] - 1
    coalitions = coalition_tables[num_changed][0]
    if num_changed < _FEWEST_CHANGES or not predictor.floors:
        return _compute_coalition_values_naive(
            predictor, coalitions, contributions, predicted
        )
    weak_coalitions = coalition_tables[_WEAK_FIELDS][0]
    groups = coalition_tables[num_changed - _WEAK_FIELDS][0]
    values = np.empty((*predicted.shape, len(coalitions)))
    for i, (request_contribs, classes) in enumerate(
        zip(contributions, predicted.T, strict=True)
    ):
        if np.abs(request_contribs).max() <= _LARGEST_CONTRIBUTION:
            steps = _iter_second_layer_preactivations(
                predictor, weak_coalitions, groups, request_contribs
            )
            values[:, i] = _compute_class_probabilities(predictor, steps, classes)
        else:
            values[:, [i]] = _compute_coalition_values_naive(
                predictor, coalitions, request_contribs[None], classes[:, None]
            )
    return values


def _iter_second_layer_preactivations(
    predictor: Predictor,
    weak_coalitions: np.ndarray,
    groups: np.ndarray,
    contributions: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the second-layer pre-activations for every coalition of one request, in chunks.

    Units that are always active within a group are linear in the weak fields, so they are folded
    into one input per weak field plus a constant. Always-inactive units only add to the constant.
    """
    kernel = predictor.kernels[1]
    floor = predictor.floors[0][0]
    weak_contribs = contributions[1 : _WEAK_FIELDS + 1]
    margins = groups[:, 1:] @ contributions[_WEAK_FIELDS + 1 :] + (
        contributions[0] - floor
    )
    is_active = margins + np.minimum(weak_contribs, 0).sum(axis=0) >= 0
    is_unstable = ~is_active & (margins + np.maximum(weak_contribs, 0).sum(axis=0) > 0)
    constant = floor + margins * (is_active | is_unstable)
    linear_terms = np.concatenate(
        [constant[:, None], is_active[:, None] * weak_contribs], axis=1
    )
    folded_kernels = (linear_terms.reshape(-1, len(kernel)) @ kernel).reshape(
        *linear_terms.shape[:2], -1
    )

    # Build each group's gather indices: the linear inputs, its unstable units, then zero padding.
    num_linear = weak_coalitions.shape[1]
    num_unstable = is_unstable.sum(axis=1)
    input_rows = np.vstack(
        [
            weak_coalitions.T,
            weak_contribs.T @ weak_coalitions.T[1:],
            np.zeros(len(weak_coalitions)),
        ]
    )
    kernel_rows = np.vstack([folded_kernels[0], kernel, np.zeros(kernel.shape[1])])
    indices = np.full(
        (len(groups), num_linear + num_unstable.max()), len(input_rows) - 1
    )
    floors = np.zeros(indices.shape)
    valid_mask = np.arange(num_unstable.max()) < num_unstable[:, None]
    indices[:, :num_linear] = np.arange(num_linear)
    indices[:, num_linear:][valid_mask] = num_linear + is_unstable.nonzero()[1]
    floors[:, num_linear:][valid_mask] = -margins[is_unstable]

    chunk_size = ROWS_PER_STEP // len(weak_coalitions)
    for chunk in (slice(i, i + chunk_size) for i in range(0, len(groups), chunk_size)):
        width = num_linear + num_unstable[chunk].max()
        activations = input_rows.take(indices[chunk, :width], 0)
        weights = kernel_rows.take(indices[chunk, :width], 0)
        weights[:, :num_linear] = folded_kernels[chunk]
        np.maximum(
            activations,
            floors[chunk, :width, None].repeat(len(weak_coalitions), 2),
            out=activations,
        )
        yield (activations.mT @ weights).reshape(-1, kernel.shape[1])


def _compute_class_probabilities(
    predictor: Predictor, steps: Iterator[np.ndarray], classes: np.ndarray
) -> np.ndarray:
    """Return the target class probability by task and coalition, using only the other classes' odds."""
    class_counts = np.array(predictor.topology.classes)
    class_ids = np.arange(class_counts.max())[:, None]
    other_indices = np.flatnonzero((class_ids < class_counts) & (class_ids != classes))
    tasks = other_indices % len(class_counts)
    target_indices = classes[tasks] * len(class_counts) + tasks
    identity = np.eye(len(predictor.offsets))
    contrast = identity[other_indices] - identity[target_indices]
    layers = list(zip(predictor.floors[1:], predictor.kernels[2:], strict=True))
    output_kernel = contrast @ layers[-1][1].T if layers else contrast

    def compute_log_odds(preactivations: np.ndarray) -> np.ndarray:
        for floor, kernel in layers[:-1]:
            preactivations = (
                np.maximum(
                    preactivations, floor[: len(preactivations)], out=preactivations
                )
                @ kernel
            )
        if layers:
            np.maximum(
                preactivations, layers[-1][0][: len(preactivations)], out=preactivations
            )
        return output_kernel @ preactivations.T

    odds = np.hstack(list(map(compute_log_odds, steps)))
    odds += predictor.offsets[other_indices] - predictor.offsets[target_indices]
    np.exp(odds.clip(-_SURE_LOG_ODDS, _SURE_LOG_ODDS, out=odds), out=odds)
    denominators = np.eye(len(class_counts))[:, tasks] @ odds
    denominators += 1
    return np.reciprocal(denominators, out=denominators)


def _compute_coalition_values_naive(
    predictor: Predictor,
    coalitions: np.ndarray,
    contributions: np.ndarray,
    predicted: np.ndarray,
) -> np.ndarray:
    task_idx, request_idx = np.indices(predicted.shape)
    values = np.empty((*predicted.shape, len(coalitions)))
    chunk_size = ROWS_PER_STEP // len(contributions)
    for chunk in (
        slice(i, i + chunk_size) for i in range(0, len(coalitions), chunk_size)
    ):
        preactivations = coalitions[chunk] @ contributions
        probs = predictor.finish(preactivations.reshape(-1, preactivations.shape[2]))
        values[..., chunk] = probs.reshape(len(probs), *predicted.shape, -1)[
            predicted, task_idx, request_idx
        ]
    return values
