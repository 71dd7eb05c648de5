"""Fault tolerance: results stay correct after task failures and executor loss."""

import numpy as np
from pyspark import TaskContext
from rentalscope.operators import features
from rentalscope.operators.ordering import with_row_number
from rentalscope.queries import features_sql, inputs
from tests.support import assert_same_rows, column, run_sql


def fail_first_attempt(map_fn):
    """Wrap ``map_fn`` so that each task's first attempt fails after yielding all its batches."""

    def wrapper(*args):
        yield from map_fn(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test")

    return wrapper


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle outputs, as if the only executor had been replaced."""
    for rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
        rdd.unpersist(True)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_base_dataset_recovers_from_task_failure_and_executor_loss(
    spark, as_if_large, odd_dir
):
    rentals = inputs.rentals(spark, odd_dir)
    base_df = features.build_base_dataset(
        rentals.mapInArrow(fail_first_attempt(iter), rentals.schema)
    )
    simulate_executor_loss(spark)
    assert_same_rows(base_df, run_sql(odd_dir, features_sql.BASE_DATASET))


def test_row_numbers_are_stable_after_executor_loss(spark, as_if_large):
    numbered_df = with_row_number(spark.range(5000).repartition(7), ["id"], start=0)
    simulate_executor_loss(spark)
    assert column(numbered_df, "position", "id") == list(range(5000))
