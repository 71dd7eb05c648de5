"""Queries that build the history features, the labels and the base dataset combining them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalscope import domain as d
from rentalscope.functions import labels
from rentalscope.operators import classes, cleaning, features, history, reports
from rentalscope.operators.features import enrich
from rentalscope.operators.history import CUSTOMER_MEAN, GENRE_RENTALS
from rentalscope.plans.datasets import build_from_documents
from rentalscope.plans.refresh import CHANGE_TYPE, SAME, IncrementalBaseDataset
from rentalscope.queries import inputs
from rentalscope.runtime import new_scratch_folder
from rentalscope.sources import tables
from rentalscope.sources.datasets import DatasetStore

_HISTORY_COUNTS = (d.FILM_RENTALS, d.CUSTOMER_RENTALS, d.GENRE_VARIETY)


def film_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's rental count (inventory turnover) and popularity class."""
    counts_df = history.count_film_rentals(inputs.rentals(spark, data_dir))
    return counts_df.withColumn(
        d.FILM_POPULARITY, labels.film_popularity(F.col(d.FILM_RENTALS))
    )


def customer_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's rental count, distinct genre count and loyalty tier."""
    counts_df = history.customer_rental_counts(inputs.rentals(spark, data_dir))
    return counts_df.withColumn(d.LOYALTY, labels.loyalty(F.col(d.CUSTOMER_RENTALS)))


def actor_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each actor's appearances across rentals, rather than films, to measure demand."""
    return history.count_actor_appearances(tables.RENTALS.load(spark, data_dir))


def customer_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's rental count per genre with their mean across rented genres."""
    is_preferred = labels.prefers_genre(F.col(GENRE_RENTALS), F.col(CUSTOMER_MEAN))
    return history.count_customer_genre_rentals(inputs.rentals(spark, data_dir)).select(
        d.CUSTOMER,
        d.GENRE,
        F.col(GENRE_RENTALS).alias(history.RENTALS),
        CUSTOMER_MEAN,
        is_preferred.alias("preferred"),
    )


def attach_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each rental with film and customer rental counts and the customer's genre count."""
    rentals = inputs.rentals(spark, data_dir)
    enriched_df = enrich(rentals, features.film_counts, features.customer_counts)
    return enriched_df.select(d.RENTAL_ID, *_HISTORY_COUNTS)


def cast_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean appearance count of the actors listed on each rental."""
    enriched_df = enrich(
        inputs.rentals(spark, data_dir), features.film_and_cast_popularity
    )
    return enriched_df.select(d.RENTAL_ID, d.CAST_POPULARITY)


def genre_revenue_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's rental count and exact 75th percentile of revenue."""
    return history.compute_revenue_thresholds(inputs.rentals(spark, data_dir))


def label_high_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label whether each rental is in the top revenue quartile of its genre."""
    labelled_df = enrich(inputs.rentals(spark, data_dir), features.high_revenue)
    return labelled_df.select(d.RENTAL_ID, history.GENRE_THRESHOLD, d.HIGH_REVENUE)


def label_prefers_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label whether each rental's customer rents its genre more than their per-genre mean."""
    labelled_df = enrich(inputs.rentals(spark, data_dir), features.customer_habits)
    return labelled_df.select(
        d.RENTAL_ID, GENRE_RENTALS, CUSTOMER_MEAN, d.PREFERS_GENRE
    )


def label_long_rental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label whether each rental's duration exceeds the median."""
    labelled_df = enrich(inputs.rentals(spark, data_dir), features.long_rental)
    return labelled_df.select(d.RENTAL_ID, history.MEDIAN_DAYS, d.LONG_RENTAL)


def label_weekend_price_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three row-level labels: weekend, price band and audience."""
    labelled_df = features.with_own_labels(inputs.rentals(spark, data_dir))
    return labelled_df.select(d.RENTAL_ID, d.WEEKEND, d.PRICE_BAND, d.AUDIENCE)


def label_history_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rental with its customer's loyalty tier and its film's popularity class."""
    labelled_df = features.with_tier_labels(attach_history_counts(spark, data_dir))
    return labelled_df.select(d.RENTAL_ID, d.LOYALTY, d.FILM_POPULARITY)


def encode_entity_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each rental's genre, customer and film as dense integer indices in sorted order."""
    code_columns = {
        d.GENRE: d.GENRE_CODE,
        d.CUSTOMER: "customer_code",
        d.FILM: "film_code",
    }
    encoders = [
        features.make_index_encoder(column, code)
        for column, code in code_columns.items()
    ]
    return enrich(inputs.rentals(spark, data_dir), *encoders).select(
        d.RENTAL_ID, *code_columns.values()
    )


def base_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base dataset: cleaned rentals with their history features and eight labels."""
    return features.build_base_dataset(inputs.rentals(spark, data_dir))


def label_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's class distribution: the observed classes, their names and shares."""
    return classes.class_balance(features.with_labels(inputs.rentals(spark, data_dir)))


def balanced_tier_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loyalty and popularity bin edges that split the current rentals into tertiles."""
    return reports.compute_balanced_tier_edges(inputs.rentals(spark, data_dir))


def build_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both CSV datasets from the raw documents, then read back the base dataset."""
    store = DatasetStore(spark, new_scratch_folder(spark, "datasets"))
    build_from_documents(tables.RENTAL_DOCS.location(data_dir), store)
    return store.current().read_base()


def refresh_base_dataset(
    spark: SparkSession, data_dir: str, since: str = "2024-07-01T00:00:00Z"
) -> DataFrame:
    """Merge rentals stored at or after ``since`` into the prior base dataset and report changes."""
    raw_df = tables.RENTALS.load(spark, data_dir)
    is_before_cutoff = F.col("stored_at") < F.lit(since).cast("timestamp_ltz")
    dataset = IncrementalBaseDataset(spark, new_scratch_folder(spark, "refreshed"))
    dataset.merge(cleaning.clean_typed(raw_df.filter(is_before_cutoff)))
    if not dataset.merge(cleaning.clean_typed(raw_df.filter(~is_before_cutoff))):
        return _select_changes(dataset.read().withColumn(CHANGE_TYPE, F.lit(SAME)))
    return _select_changes(dataset.read())


def _select_changes(refreshed_df: DataFrame) -> DataFrame:
    derived_columns = *_HISTORY_COUNTS, d.CAST_POPULARITY, d.GENRE_CODE, *d.LABELS
    return refreshed_df.select(d.RENTAL_ID, CHANGE_TYPE, *derived_columns)
