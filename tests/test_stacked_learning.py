"""Vectorized training of stacked network replicas, one replica per shard."""

import numpy as np
import pytest

from rentalscope.learning.network import AdamTrainer, Topology


@pytest.mark.parametrize("classes", [(2, 3, 2), (3,)])
@pytest.mark.parametrize(
    ("sizes", "most_calls"), [((300, 257, 256, 281), 43), ((40, 0, 1), 6)]
)
def test_stacked_training_batches_calls_and_matches_separate_runs(
    monkeypatch, classes, sizes, most_calls
):
    rng = np.random.default_rng(0)
    topology = Topology((5, 12, 6), classes)
    weights = topology.initial_weights(rng)
    initial_state = np.stack([weights, weights * 0, weights * 0])
    examples = [
        (
            np.float32(rng.normal(size=(n, 5))),
            rng.integers(0, classes, (n, len(classes))),
        )
        for n in sizes
    ]
    trainers = [
        AdamTrainer(topology, initial_state.copy(), steps=3, dropout=0.2) for _ in sizes
    ]
    for seed, (trainer, shard_data) in enumerate(zip(trainers, examples, strict=True)):
        trainer.run(*shard_data, 8, 0.01, np.random.default_rng(seed))

    calls = []
    differentiate = AdamTrainer.differentiate
    monkeypatch.setattr(
        AdamTrainer, "differentiate", lambda *args: calls.append(differentiate(*args))
    )
    stacked_trainer = AdamTrainer(
        topology,
        initial_state[:, None].repeat(len(sizes), axis=1),
        steps=3,
        dropout=0.2,
    )
    shards = [
        (*shard_data, np.random.default_rng(seed))
        for seed, shard_data in enumerate(examples)
    ]
    assert stacked_trainer.run_each(shards, 8, 0.01) == [
        trainer.steps for trainer in trainers
    ]
    np.testing.assert_array_equal(
        stacked_trainer.state.swapaxes(0, 1), [trainer.state for trainer in trainers]
    )
    assert len(calls) <= most_calls
