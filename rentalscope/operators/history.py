"""Aggregate the cleaned rental history by film, customer, genre and actor.

Films and customers are keyed by name, so those that share a name are merged. Rows are not
deduplicated: a rental entered twice counts twice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentalscope import domain as d
from rentalscope.operators.ordering import compute_exact_quantiles, with_running_total

RENTALS = "rentals"
GENRE_RENTALS = "genre_rentals"
CUSTOMER_MEAN = "customer_mean"
ACTOR = "actor"
APPEARANCES = "appearances"
GENRE_THRESHOLD = "genre_p75"
MEDIAN_DAYS = "median_days"


def count_rentals(
    rentals: DataFrame, *keys: Column | str, name: str = RENTALS
) -> DataFrame:
    """Count rows grouped by ``keys``."""
    return rentals.groupBy(*keys).agg(F.count("*").alias(name))


def count_film_rentals(rentals: DataFrame) -> DataFrame:
    """Count rentals per film."""
    return count_rentals(rentals, d.FILM, name=d.FILM_RENTALS)


def customer_rental_counts(rentals: DataFrame) -> DataFrame:
    """Count rentals and distinct genres per customer."""
    return rentals.groupBy(d.CUSTOMER).agg(
        F.count("*").alias(d.CUSTOMER_RENTALS),
        F.count_distinct(d.GENRE).alias(d.GENRE_VARIETY),
    )


def count_customer_genre_rentals(rentals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count rentals per customer and genre, with the customer's total, genre count and mean.

    The window runs after aggregation, so even a skewed customer has only one row per genre in it.
    """
    customer_window = Window.partitionBy(d.CUSTOMER)
    return (
        rentals.groupBy(d.CUSTOMER, d.GENRE)
        .agg(F.count("*").alias(GENRE_RENTALS), *extra_aggs)
        .withColumns(
            {
                d.CUSTOMER_RENTALS: F.sum(GENRE_RENTALS).over(customer_window),
                d.GENRE_VARIETY: F.count("*").over(customer_window),
            }
        )
        .withColumn(CUSTOMER_MEAN, F.col(d.CUSTOMER_RENTALS) / F.col(d.GENRE_VARIETY))
    )


def count_actor_appearances(rentals: DataFrame, cast_col: str = d.CAST) -> DataFrame:
    """Count occurrences of each name in the ``cast_col`` arrays, ignoring null and empty names."""
    # With a plain explode, Catalyst would infer a filter that evaluates each array a second time.
    actors_df = rentals.select(F.explode_outer(cast_col).alias(ACTOR)).filter(
        F.col(ACTOR) != ""
    )
    return count_rentals(actors_df, ACTOR, name=APPEARANCES)


def compute_group_quantile(
    rentals: DataFrame, value_col: str, p: float, name: str, *group_cols: str
) -> DataFrame:
    """Compute the exact ``p`` quantile of ``value_col``, per group or overall, as ``name``."""
    counts_df = count_rentals(rentals, *group_cols, value_col)
    cumulative_df = with_running_total(
        counts_df, [value_col], F.col(RENTALS), group_cols
    )
    return compute_exact_quantiles(cumulative_df, value_col, {name: p}, group_cols)


def compute_revenue_thresholds(rentals: DataFrame) -> DataFrame:
    """Compute each genre's rental count ``n`` and inclusive high-revenue threshold."""
    return compute_group_quantile(
        rentals, d.REVENUE, d.HIGH_REVENUE_QUANTILE, GENRE_THRESHOLD, d.GENRE
    )


def compute_median_days(rentals: DataFrame) -> float | None:
    """Return the exact median rental duration in days, or None if there are no rentals."""
    return compute_group_quantile(rentals, d.RENTAL_DAYS, 0.5, MEDIAN_DAYS).first()[
        MEDIAN_DAYS
    ]
