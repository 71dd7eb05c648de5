"""Test the network's gradient computation and Adam updates."""

from dataclasses import replace

import numpy as np
import pytest
from rentalscope.learning.network import AdamTrainer, Topology
from rentalscope.operators.encoding import Encoder
from rentalscope.queries import features
from rentalscope.runtime import materialize


@pytest.fixture(scope="module")
def encoded(spark, small_dir):
    """Return the encoded model dataset and its input feature layout."""
    base_df = materialize(features.base_dataset(spark, small_dir))
    encoder = Encoder.fit(base_df)
    return materialize(encoder.model_dataset(base_df)), encoder.inputs


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    topology = Topology((4, 5, 3), (2, 3, 2))
    weights = topology.initial_weights(rng).astype(np.float64)
    state = np.stack(
        [weights + rng.normal(0, 0.1, len(weights)), weights * 0, weights * 0]
    )
    inputs = rng.normal(size=(9, 4))
    targets = rng.integers(0, (2, 3, 2), (9, 3))

    def compute_loss_and_gradient(perturbation):
        trainer = AdamTrainer(topology, state + perturbation, steps=0, dropout=0.25)
        prepared = trainer.prepare(targets, np.random.default_rng(1))
        probabilities = trainer.differentiate(inputs, *prepared)
        true_class_probabilities = np.take_along_axis(
            probabilities, targets.T[None], axis=0
        )
        return -np.log(true_class_probabilities).sum() / len(inputs), trainer.gradient

    perturbations = 1e-6 * np.eye(len(weights))
    numerical_gradient = [
        (compute_loss_and_gradient(h)[0] - compute_loss_and_gradient(-h)[0]) / 2e-6
        for h in perturbations
    ]
    np.testing.assert_allclose(
        compute_loss_and_gradient(0)[1], numerical_gradient, atol=1e-7
    )


def test_first_adam_step_size_matches_learning_rate():
    rng = np.random.default_rng(0)
    topology = Topology((4, 6), (2, 3))
    initial_weights = topology.initial_weights(rng)
    trainer = AdamTrainer(
        topology,
        np.stack([initial_weights, initial_weights * 0, initial_weights * 0]),
        steps=0,
        dropout=0.0,
    )
    inputs = rng.normal(size=(8, 4)).astype(np.float32)
    trainer.run(inputs, rng.integers(0, 2, (8, 2)), 8, 0.001, rng)
    _, head_updates = topology.views(trainer.state[0] - initial_weights)
    np.testing.assert_allclose(np.abs(head_updates.kernel), 0.001, rtol=0.02)
