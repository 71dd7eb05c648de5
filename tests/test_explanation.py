"""Tests for Shapley values computed from grouped coalitions against exhaustive scoring."""

import numpy as np
import pyarrow as pa
import pytest

from rentalscope.learning import explanation
from rentalscope.learning.model import build_topology
from rentalscope.learning.network import Predictor


@pytest.mark.parametrize("hidden_layers", [(24,), (32, 16), (16, 12, 8)])
def test_coalition_grouping_skips_forward_passes_and_matches_exhaustive_scoring(
    monkeypatch, hidden_layers
):
    rng = np.random.default_rng(0)
    num_fields = len(explanation.FIELDS)
    topology = build_topology(num_fields, hidden_layers)
    weights = topology.initial_weights(rng)
    weights += rng.uniform(0, 0.05, len(weights))
    baseline = rng.normal(size=num_fields)
    deltas = rng.normal(size=(5, num_fields))
    deltas[1, :3], deltas[2], deltas[3, 4], deltas[4, 7] = 0, 1e-6, 100, 1e12
    batch = pa.record_batch(
        {"id": range(len(deltas)), "features": list(baseline + deltas)}
    )
    scored_row_counts = []
    original_finish = Predictor.finish

    def record_scored_rows(self, sums):
        scored_row_counts.append(len(sums))
        return original_finish(self, sums)

    def compute_shapley_values():
        field_masks = np.eye(num_fields, dtype=bool)
        (result,) = explanation._explain_batches(
            topology, weights, baseline, field_masks, [batch]
        )
        return np.array([column.to_numpy() for column in result.columns[2:]])

    monkeypatch.setattr(Predictor, "finish", record_scored_rows)
    grouped_values = compute_shapley_values()
    assert (
        sum(scored_row_counts) == len(deltas) + 2**num_fields
    ), "only the extreme request is scored set by set"
    monkeypatch.setattr(explanation, "_FEWEST_CHANGES", num_fields + 1)
    np.testing.assert_allclose(
        grouped_values, compute_shapley_values(), rtol=0, atol=1e-12, equal_nan=False
    )
