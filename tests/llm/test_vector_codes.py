"""Tests for GNAT nearest-neighbour search and product quantisation against brute force."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from rentalscope.llm import queries
from rentalscope.llm.gnat import Gnat
from rentalscope.llm.vector_codes import ProductQuantizer
from rentalscope.runtime import create_local_df
from tests.support import assert_same_rows, collect_records

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def find_nearest_centroid(codebook, subvector):
    return min(
        (sum((x - y) ** 2 for x, y in zip(subvector, c)), n)
        for n, c in enumerate(codebook)
    )


def codes_by_brute_force(rows):
    rows = sorted(
        (
            row
            for row in rows
            if all(x is not None and math.isfinite(x) for x in row[1] or [None])
        ),
        key=lambda row: row[0],
    )
    subvector_dim = len(rows[0][1]) // 8
    flat_codebooks = []
    codes, errors = [""] * len(rows), [0] * len(rows)
    for start in range(0, 8 * subvector_dim, subvector_dim):
        subvectors = [
            [math.floor(4096 * x) for x in row[1][start : start + subvector_dim]]
            for row in rows
        ]
        codebook = subvectors[:16]
        for _ in range(6):
            clusters = [[] for _ in codebook]
            for subvector in subvectors:
                clusters[find_nearest_centroid(codebook, subvector)[1]].append(
                    subvector
                )
            codebook = [
                [sum(xs) // len(cluster) for xs in zip(*cluster)] or c
                for cluster, c in zip(clusters, codebook)
            ]
        flat_codebooks += [x for centroid in codebook for x in centroid]
        for i, (error, centroid_id) in enumerate(
            find_nearest_centroid(codebook, subvector) for subvector in subvectors
        ):
            codes[i] += f"{centroid_id:02x}"
            errors[i] += error
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row[2]] += error
    digest = hashlib.sha256(",".join(map(str, flat_codebooks)).encode()).hexdigest()
    columns = "vec_id", "code", "error", "label_error", "codebooks_sha256"
    return [
        dict(zip(columns, (row[0], code, error, error_by_label[row[2]], digest)))
        for row, code, error in zip(rows, codes, errors)
    ]


@pytest.mark.parametrize("degree", [1, 2, 4])
@pytest.mark.parametrize(
    ("entries", "width", "extent"),
    [(1, 3, 9), (16, 8, 2000), (60, 2, 3), (200, 1, 10**9)],
)
def test_gnat_finds_nearest_centroid_and_breaks_ties_by_index(
    degree, entries, width, extent
):
    rng = np.random.default_rng(entries)
    codebook, points = (
        rng.integers(-extent, extent, (count, width)) for count in (entries, 300)
    )
    actual = Gnat(codebook, degree).nearest(points)
    expected = [
        find_nearest_centroid(codebook.tolist(), point) for point in points.tolist()
    ]
    assert list(zip(actual.squared, actual.entry)) == expected


def test_gnat_distinguishes_distances_beyond_float_precision():
    codebook = np.array([[2**30, 1], [2**30, 0], [-(2**30), 0]])
    assert Gnat(codebook, degree=2).nearest(np.array([[0, 0]])).entry.tolist() == [1]


def test_gnat_prunes_most_centroids():
    rng = np.random.default_rng(0)
    codebook, points = (rng.integers(-4096, 4096, (count, 2)) for count in (256, 1000))
    assert Gnat(codebook).nearest(points).measured.mean() < 256 / 8


def test_query_matches_brute_force(spark, small_dir):
    rows = queries.load(spark, small_dir, "embeddings").collect()
    assert_same_rows(
        queries.compressed_vectors(spark, small_dir), codes_by_brute_force(rows)
    )


@pytest.mark.parametrize("count", [5, 900])
def test_query_handles_duplicates_ties_and_invalid_vectors(
    spark, as_if_large, tmp_path, count
):
    grid = np.random.default_rng(1).integers(-2, 2, (count, 16)) / 4096
    rows = [
        (n, grid[n * (n % 3 > 0)].tolist(), [None, None, 1, 2][n % 4])
        for n in range(count)
    ]
    invalid_vectors = [[x] + [0.0] * 15 for x in (None, math.nan, math.inf, -math.inf)]
    rows += [
        (-n, vector, 1) for n, vector in enumerate([None, *invalid_vectors], start=1)
    ]
    rows.append(rows[1])
    embeddings_df = create_local_df(spark, rows, SCHEMA).repartition(5)
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_same_rows(
        queries.compressed_vectors(spark, str(tmp_path)), codes_by_brute_force(rows)
    )


def test_reconstruction_error_matches_reported_error(spark, small_dir):
    vectors_df = queries.load(spark, small_dir, "embeddings")
    quantizer = ProductQuantizer.fit(vectors_df, parts=16, entries=200, rounds=1)
    encoded_df = quantizer.encode(vectors_df).withColumnRenamed("embedding", "original")
    for row in collect_records(quantizer.decode(encoded_df)):
        residual = np.floor(np.multiply(row["original"], 4096)) - np.multiply(
            row["embedding"], 4096
        )
        assert len(row["code"]) == 16 and residual @ residual == row["error"]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, [1.0, 2.0, 3.0], "x", "x"),
        (2, [], None, "y"),
        (1, [1.0], "z", None),
    ]
    schema = "vec_id int, embedding array<double>, code string, cell string"
    vectors_df = create_local_df(spark, rows, schema)
    quantizer = ProductQuantizer.fit(vectors_df, parts=2, scale=1)
    assert quantizer.codebooks.tolist() == [
        [[1, 0], [0, 0], [1, 2]],
        [[0, 0], [0, 0], [3, 0]],
    ]
    encoded = {
        row["cell"]: (row["code"], row["error"])
        for row in collect_records(quantizer.encode(vectors_df))
    }
    assert encoded == {None: (b"\0\0", 0), "y": (b"\1\0", 0), "x": (b"\2\2", 0)}
    assert (
        quantizer.decode(create_local_df(spark, [[None]], "code binary")).first()[1]
        is None
    )

    assert not collect_records(
        ProductQuantizer.fit(vectors_df.limit(0)).encode(vectors_df.limit(0))
    )
    with pytest.raises(ValueError, match="too large"):
        ProductQuantizer.fit(vectors_df, scale=1e12)
