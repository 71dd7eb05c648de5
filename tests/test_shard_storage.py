"""Shard serialization: small integers are stored as bytes because shards are read every epoch."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentalscope import domain as d
from rentalscope.learning import shards
from rentalscope.learning.shards import Layout, Shards
from rentalscope.operators.encoding import FEATURES, TARGETS
from rentalscope.operators.sampling import FIT, plan_split


def test_one_hot_features_and_targets_use_one_byte_each(spark):
    ids_df = spark.range(500).toDF(d.RENTAL_ID)
    id_col = F.col(d.RENTAL_ID)
    feature_cols = [F.sin(id_col), *[id_col % 20 == i for i in range(20)]]
    examples_df = ids_df.select(
        id_col,
        F.array(*[col.cast("float") for col in feature_cols]).alias(FEATURES),
        F.array_repeat((id_col % 2).cast("int"), len(d.LABELS)).alias(TARGETS),
    )
    split = plan_split(ids_df)
    packed = Shards.pack(examples_df, split, len(feature_cols), Layout())
    (total_bytes,) = spark.read.parquet(packed.folder).agg(F.sum(F.length(FIT))).first()
    assert total_bytes // split.sizes.fit == 4 + 20 + len(d.LABELS)


@pytest.mark.parametrize("rows", [0, 1, 7])
@pytest.mark.parametrize("column", [0, 3])
@pytest.mark.parametrize("value", [1, -128, 128, 256, 0.5, 1e30, np.inf, np.nan])
def test_pack_unpack_round_trip_is_lossless(rows, column, value):
    values = np.float32(
        np.random.default_rng(0).integers(0, 3, (rows, 4 + len(d.LABELS)))
    )
    values[-1:, column] = value
    features, targets = shards._unpack_rows(shards._pack_rows(values), 4)
    np.testing.assert_array_equal(features, values[:, :4], strict=True)
    np.testing.assert_array_equal(targets, values[:, 4:])
