"""Tests that training steps reuse preallocated buffers."""

import tracemalloc

import numpy as np
import pytest

from rentalscope.learning import network
from rentalscope.learning.network import AdamTrainer, Topology

TOPOLOGY = Topology((5, 256, 64), (2, 3))


def start():
    weights = TOPOLOGY.initial_weights(np.random.default_rng(0))
    return np.stack([weights, weights * 0, weights * 0])


def make_examples(num_rows, seed):
    rng = np.random.default_rng(seed)
    features = np.float32(rng.normal(size=(num_rows, 5)))
    return features, rng.integers(0, TOPOLOGY.classes, (num_rows, 2)), rng


def test_subsequent_batches_allocate_less_than_one_layer_of_activations():
    trainer = AdamTrainer(TOPOLOGY, start(), steps=0, dropout=0.2)
    features, targets, rng = make_examples(256, seed=1)
    batch = features, *trainer.prepare(targets, rng)
    trainer.differentiate(*batch)
    first_gradient = trainer.gradient.copy()
    tracemalloc.start()
    try:
        trainer.differentiate(*batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 256 * 256 * 4
    np.testing.assert_array_equal(trainer.gradient, first_gradient)


@pytest.mark.parametrize("piece", [1000, 40_000])
def test_chunked_adam_update_matches_unchunked_exactly(monkeypatch, piece):
    states = []
    for chunk_size in (piece, 10**6):
        monkeypatch.setattr(network, "_WEIGHTS_PER_PIECE", chunk_size)
        trainer = AdamTrainer(
            TOPOLOGY, start()[:, None].repeat(3, axis=1), steps=0, dropout=0.2
        )
        trainer.run_each([make_examples(n, seed=n) for n in (150, 140, 133)], 8, 0.01)
        states.append(trainer.state)
    np.testing.assert_array_equal(*states)
