"""Queries that build business and data quality reports from the rental history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalscope.domain import RENTED_AT
from rentalscope.operators import cleaning, features, reports
from rentalscope.queries import inputs
from rentalscope.sources import tables


def revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rental count and revenue by day, month and year, with a grand total."""
    return reports.compute_revenue_by_period(inputs.rentals(spark, data_dir))


def genre_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per genre, in total and from high-revenue rentals by customers who prefer it."""
    labelled_df = features.enrich(
        inputs.rentals(spark, data_dir), features.high_revenue
    )
    return reports.compute_genre_profitability(labelled_df)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue, with their loyalty tier and high-revenue rental count."""
    labelled_df = features.enrich(
        inputs.rentals(spark, data_dir), features.high_revenue
    )
    return reports.rank_customers_by_revenue(labelled_df)


def rental_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's demand and weekend share by calendar month, excluding null dates."""
    dated_df = tables.RENTALS.load(spark, data_dir).filter(F.col(RENTED_AT).isNotNull())
    return reports.compute_genre_seasonality(cleaning.clean_typed(dated_df))


def namesake_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names and titles shared by multiple ids, which make features and profiles disagree."""
    return reports.find_name_collisions(tables.RENTALS.load(spark, data_dir))


def double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rentals recorded under different ids, which inflate counts and revenue."""
    return reports.find_duplicate_rentals(inputs.rentals(spark, data_dir))
