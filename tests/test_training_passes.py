"""Test that a training pass limits how many shards a task holds in memory at once."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from rentalscope import domain as d
from rentalscope.learning import shards
from rentalscope.learning.model import build_topology
from rentalscope.learning.shards import Layout, PassRequest, Shards
from rentalscope.operators.encoding import FEATURES, TARGETS
from rentalscope.operators.sampling import FIT, plan_split


def test_task_receives_one_full_shard_per_batch(spark, monkeypatch):
    ids_df = spark.range(50_000).toDF(d.RENTAL_ID)
    num_features = 20
    examples_df = ids_df.select(
        d.RENTAL_ID,
        F.array_repeat(F.sin(d.RENTAL_ID).cast("float"), num_features).alias(FEATURES),
        F.array_repeat(F.lit(0), len(d.LABELS)).alias(TARGETS),
    )
    batch_count = spark.sparkContext.accumulator(0)
    original_work = shards._work

    def count_batches(*args):
        batches = list(args[-1])
        batch_count.add(len(batches))
        return original_work(*args[:-1], iter(batches))

    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    monkeypatch.setattr(shards, "_work", count_batches)
    packed_shards = Shards.pack(examples_df, plan_split(ids_df), num_features, Layout())
    topology = build_topology(num_features, [2])
    request = PassRequest(
        topology, d.LABELS, topology.initial_weights(np.random.default_rng(0))
    )
    (result,) = packed_shards.run_wave(0, [request], [FIT])
    assert (
        result.tallies[0, 0] == 36_000
        and batch_count.value == packed_shards.per_wave == 4
    )
