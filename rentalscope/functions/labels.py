"""The eight labeling rules, each returning an integer class index."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentalscope import domain
from rentalscope.functions.numeric import bucketize

_FRIDAY = 4


def label_high_revenue(revenue: Column, threshold: Column) -> Column:
    """Return 1 if revenue is at or above the threshold."""
    return (revenue >= threshold).cast("int")


def label_weekend(rented_at: Column) -> Column:
    """Return 1 for Friday through Sunday, and 0 for other days and unparseable (null) dates."""
    return F.when(F.weekday(rented_at) >= _FRIDAY, 1).otherwise(0)


def prefers_genre(genre_rentals: Column, customer_mean: Column) -> Column:
    """Return 1 if genre rentals exceed the customer's mean. Single-genre customers always get 0."""
    return (genre_rentals > customer_mean).cast("int")


def label_long_rental(days: Column, median_days: Column) -> Column:
    """Return 1 if the rental duration is strictly above the median."""
    return (days > median_days).cast("int")


def label_price_band(price: Column) -> Column:
    """Bucket the price into economy (0), standard (1) or premium (2)."""
    return bucketize(price, domain.PRICE_BIN_EDGES)


def label_audience(rating: Column) -> Column:
    """Map the rating to children (0), teenagers (1) or adults (2). Unknown ratings default to 0."""
    cases = [
        F.when(rating == code, audience)
        for code, audience in domain.AUDIENCE_BY_RATING.items()
    ]
    return F.coalesce(*cases, F.lit(0))


def loyalty(customer_rentals: Column) -> Column:
    """Bucket the customer's rental count into bronze (0), silver (1) or gold (2)."""
    return bucketize(customer_rentals, domain.LOYALTY_BIN_EDGES)


def film_popularity(film_rentals: Column) -> Column:
    """Bucket the film's rental count into low (0), medium (1) or high (2) popularity."""
    return bucketize(film_rentals, domain.POPULARITY_BIN_EDGES)
