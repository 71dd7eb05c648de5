"""Per-row class predictions and losses, computed every epoch for learning curves."""

import tracemalloc
from itertools import product

import numpy as np

from rentalscope.learning.network import Topology, cross_entropy


def test_ties_resolve_to_positive_for_binary_and_first_class_for_multiclass():
    topology = Topology((1, 1), (2, 4))
    cases = np.array([*product((0.0, 0.25, 0.5), repeat=4), [np.nan] * 4]).T
    predicted = topology.predicted(np.stack([cases, cases], axis=1))
    np.testing.assert_array_equal(
        predicted, [cases[1] >= 0.5, cases.argmax(axis=0)], strict=True
    )


def test_cross_entropy_is_computed_in_place_and_matches_formula():
    rng = np.random.default_rng(0)
    probabilities = rng.random((3, 8, 2000), np.float32).round(1)
    labels = rng.integers(0, 3, (2000, 8), np.int8).T
    tracemalloc.start()
    try:
        losses = cross_entropy(probabilities, labels)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * losses.nbytes
    true_class_probs = np.float64(np.choose(labels, probabilities))
    np.testing.assert_array_equal(
        losses, -np.log(true_class_probs.clip(1e-7, 1 - 1e-7))
    )
