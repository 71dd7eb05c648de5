"""Queries that scale, encode and split the base dataset for training."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rentalscope import domain as d
from rentalscope.learning import selection
from rentalscope.operators import encoding, features, sampling, scaling
from rentalscope.plans import datasets
from rentalscope.queries import inputs
from rentalscope.runtime import create_local_df, materialize, new_scratch_folder
from rentalscope.sources.models import ScalerStore


def _scale_predictors(
    rentals: DataFrame, kind: str, film_features: features.Enrichment
) -> DataFrame:
    predictors = scaling.get_predictors_by_scaling(kind)
    enriched_df = features.enrich(rentals, film_features, features.customer_counts)
    predictors_df = materialize(enriched_df.select(d.RENTAL_ID, *predictors))
    return scaling.apply_scales(
        predictors_df, scaling.fit_scales(predictors_df, predictors)
    )


def zscore_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the five unbounded predictors to mean 0 and population standard deviation 1."""
    return _scale_predictors(
        inputs.rentals(spark, data_dir), d.ZSCORE, features.film_counts
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the five bounded predictors to the range [0, 1]."""
    return _scale_predictors(
        inputs.rentals(spark, data_dir), d.MINMAX, features.film_and_cast_popularity
    )


def scale_from_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale all predictors by their fixed business bounds, without fitting or clipping."""
    predictors_df = inputs.rentals_with_predictors(spark, data_dir).select(
        d.RENTAL_ID, *d.FEATURE_SPECS
    )
    return scaling.apply_scales(predictors_df, scaling.scales_from_bounds())


def save_production_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the scalers for serving, then reload and return their parameters."""
    store = ScalerStore(spark, new_scratch_folder(spark, "scalers"))
    datasets.save_production_scalers(partial(inputs.rentals, spark, data_dir), store)
    return create_local_df(spark, store.load_scales(), scaling.SCALE_SCHEMA)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each rental's genre and rating using the values present in the data."""
    categories_df = inputs.rentals(spark, data_dir).select(
        d.RENTAL_ID, d.GENRE, d.RATING
    )
    return encoding.one_hot(categories_df)


def encode_fixed_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode genre and rating with the serving model's vocabularies; unseen values get all zeros."""
    vocabularies = encoding.get_input_vocabularies(
        inputs.serving_model(spark, data_dir).inputs
    )
    categories_df = inputs.rentals(spark, data_dir).select(
        d.RENTAL_ID, d.GENRE, d.RATING
    )
    genre_code = encoding.encode_genre(
        categories_df[d.GENRE], vocabularies.genres
    ).cast("bigint")
    return vocabularies.encode(categories_df.withColumn(d.GENRE_CODE, genre_code))


def model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model dataset: scaled predictors, one-hot categories and unchanged labels."""
    return encoding.model_dataset(materialize(inputs.base_dataset(spark, data_dir)))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each rental's feature vector and its eight targets."""
    return encoding.assemble_features(model_dataset(spark, data_dir))


def split_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split rentals into training, validation and test sets of exact sizes."""
    rentals = inputs.rentals(spark, data_dir)
    return rentals.select(d.RENTAL_ID, sampling.plan_split(rentals).subset)


def sample_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic uniform sample of 5,000 cleaned rentals used in the scatter plots."""
    return sampling.sample_exact(inputs.rentals(spark, data_dir))


def data_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether there are enough training rows for the number of features and tasks."""
    return selection.data_sufficiency(inputs.rentals(spark, data_dir))
