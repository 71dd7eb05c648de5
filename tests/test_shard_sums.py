"""State aggregation in a training pass: what tasks emit and what the driver collects."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from rentalscope import domain as d
from rentalscope.learning import shards
from rentalscope.learning.model import build_topology
from rentalscope.learning.shards import Layout, TrainingSpec, PassRequest, Shards
from rentalscope.operators.encoding import FEATURES, TARGETS
from rentalscope.operators.sampling import FIT, plan_split

ROWS, FIT_ROWS, WIDTH = 3200, 2304, 3


def build_shards(spark, shard_count):
    id_col = F.col(d.RENTAL_ID)
    ids_df = spark.range(ROWS).toDF(d.RENTAL_ID)
    examples_df = ids_df.select(
        id_col,
        F.array(*[F.sin(id_col * (i + 1)).cast("float") for i in range(WIDTH)]).alias(
            FEATURES
        ),
        F.array_repeat((id_col % 2).cast("int"), len(d.LABELS)).alias(TARGETS),
    )
    return Shards.pack(
        examples_df, plan_split(ids_df), WIDTH, Layout(FIT_ROWS // shard_count)
    )


@pytest.fixture
def order():
    topology = build_topology(WIDTH, (8,))
    weights = topology.initial_weights(np.random.default_rng(0))
    state = np.stack([weights, weights * 0, weights * 0])
    return PassRequest(
        topology, d.LABELS, weights, TrainingSpec(state, 0, 0.1, 4, 0.01, seed=(1,))
    )


@pytest.mark.parametrize("shard_count", [64, 128])
def test_each_task_emits_one_aggregated_state(spark, order, monkeypatch, shard_count):
    emitted_rows = spark.sparkContext.accumulator(0)
    original_work = shards._work

    def count_emitted_rows(*args):
        for batch in original_work(*args):
            emitted_rows.add(len(batch))
            yield batch

    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    monkeypatch.setattr(shards, "_work", count_emitted_rows)
    (result,) = build_shards(spark, shard_count).run_wave(0, [order], [FIT])
    assert emitted_rows.value == 2 and result.tallies[0, 0] == FIT_ROWS


def test_averaged_state_is_independent_of_partitioning(spark, order, monkeypatch):
    monkeypatch.setattr(shards, "FAN_IN", 96)
    (sequential_result,) = build_shards(spark, 96).run_wave(0, [order], [FIT])
    states = []
    for parallelism, fan_in in (2, 32), (7, 32), (11, 3):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        monkeypatch.setattr(shards, "FAN_IN", fan_in)
        states.append(build_shards(spark, 96).run_wave(0, [order], [FIT])[0].state)
    assert all(np.array_equal(states[0], state) for state in states)
    np.testing.assert_allclose(states[0], sequential_result.state, rtol=1e-5, atol=1e-6)


def test_driver_collects_one_state_per_network(spark, order, monkeypatch):
    packed = build_shards(spark, 96)
    df_class = type(spark.range(0))
    collected_tables = []
    original_to_arrow = df_class.toArrow

    def spy_to_arrow(self):
        collected_tables.append(original_to_arrow(self))
        return collected_tables[-1]

    monkeypatch.setattr(df_class, "toArrow", spy_to_arrow)
    packed.run_wave(0, [order, order], [FIT])
    assert [len(table) for table in collected_tables] == [2]
