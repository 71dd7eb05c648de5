"""Tests for features, labels, scaling and encoding with hand-computed results."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rentalscope import domain as d
from rentalscope.functions import labels
from rentalscope.operators import encoding, features, scaling
from rentalscope.runtime import create_local_df
from tests.support import column, collect_records

FIELDS = (
    d.CUSTOMER,
    d.FILM,
    d.GENRE,
    d.REVENUE,
    d.RENTED_AT,
    d.PRICE,
    d.RATING,
    d.RENTAL_DAYS,
    d.CAST,
)
RENTALS = [
    ("Ana", "F1", "Drama", 1, datetime(2005, 5, 26), 1.00, "G", 1, ["X", "Y"]),
    ("Ana", "F1", "Drama", 2, datetime(2005, 5, 27), 1.00, "G", 2, ["X", "Y"]),
    ("Ana", "F2", "Drama", 3, datetime(2005, 5, 28), 3.00, "PG-13", 3, ["Y"]),
    ("Ana", "F3", "Acción", 5, datetime(2005, 5, 29, 23, 59), 4.99, "R", 4, []),
    ("Bo", "F1", "Drama", 10, datetime(2005, 5, 30), 1.00, "G", 4, ["X", "Y"]),
    ("Bo", "F3", "Acción", 5, None, 4.99, "R", 5, []),
    ("Cy", "F4", "Niños", 0, datetime(2005, 1, 1), 1.01, "NR", 9, ["X", "Z", "Z"]),
]
EXPECTED = {
    d.FILM_RENTALS: [3, 3, 1, 2, 3, 2, 1],
    d.CUSTOMER_RENTALS: [4, 4, 4, 4, 2, 2, 1],
    d.GENRE_VARIETY: [2, 2, 2, 2, 2, 2, 1],
    d.CAST_POPULARITY: [4, 4, 4, 0, 4, 0, 8 / 3],
    d.GENRE_CODE: [1, 1, 1, 0, 1, 0, 2],
    d.HIGH_REVENUE: [0, 0, 0, 1, 1, 1, 1],
    d.WEEKEND: [0, 1, 1, 1, 0, 0, 1],
    d.PREFERS_GENRE: [1, 1, 1, 0, 0, 0, 0],
    d.LONG_RENTAL: [0, 0, 0, 0, 0, 1, 1],
    d.PRICE_BAND: [0, 0, 1, 2, 0, 2, 1],
    d.AUDIENCE: [0, 0, 1, 2, 0, 2, 0],
    d.LOYALTY: [0] * 7,
    d.FILM_POPULARITY: [0] * 7,
}


@pytest.mark.parametrize(
    ("rule", "counts"),
    [(labels.loyalty, (20, 21, 30, 31)), (labels.film_popularity, (12, 13, 22, 23))],
)
def test_tier_upper_bounds_are_inclusive(spark, rule, counts):
    assert tuple(spark.range(1).select(*[rule(F.lit(n)) for n in counts]).first()) == (
        0,
        1,
        1,
        2,
    )


def test_scaling_does_not_clip_out_of_range_values(spark):
    request_df = create_local_df(
        spark, [(4.99, 8.99)], f"{d.REVENUE} double, {d.PRICE} double"
    )
    scales = [
        s for s in scaling.scales_from_bounds() if s.variable in request_df.columns
    ]
    assert tuple(scaling.apply_scales(request_df, scales).first()) == pytest.approx(
        (-0.43, 2.0)
    )


def test_one_hot_supports_more_categories_than_max_indicators(spark):
    num_genres = encoding.MAX_INDICATORS + 5
    rentals_df = spark.range(num_genres).selectExpr(
        "id AS rental_id",
        f"lpad(string(id), 6, '0') AS {d.GENRE}",
        f"'G' AS {d.RATING}",
    )
    (row,) = collect_records(
        encoding.one_hot(rentals_df).filter(f"rental_id = {num_genres - 2}")
    )
    assert (row["genre_flags"], row["rating_flags"]) == (
        [0] * (num_genres - 2) + [1, 0],
        [1],
    )
