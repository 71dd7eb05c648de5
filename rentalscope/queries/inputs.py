"""Input loaders shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from rentalscope.domain import REQUEST_ID
from rentalscope.learning.model import Model
from rentalscope.operators import cleaning, features, requests
from rentalscope.runtime import spread
from rentalscope.sources import models, tables


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rental documents."""
    return tables.RENTAL_DOCS.load(spark, data_dir)


def rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flat rental export and convert it to the cleaned schema."""
    return cleaning.clean_typed(tables.RENTALS.load(spark, data_dir))


def rentals_with_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rentals with their ten predictors."""
    return features.with_predictors(rentals(spark, data_dir))


def labelled_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rentals with their ten predictors and eight labels."""
    return features.with_predictors_and_labels(rentals(spark, data_dir))


def base_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base dataset, partitioned so that writing it uses all cores."""
    return spread(features.build_base_dataset(rentals(spark, data_dir)))


def validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate the logged requests, keeping both accepted and rejected ones."""
    return requests.validate(tables.SCORE_REQUESTS.load(spark, data_dir)).distinct()


def accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated valid requests, partitioned so that scoring uses all cores."""
    return spread(
        validated_requests(spark, data_dir).filter(requests.ACCEPTED), [REQUEST_ID]
    )


def serving_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the saved model with the lowest model number."""
    return models.load_serving_model(spark, tables.SAVED_MODELS.location(data_dir))


def saved_models(spark: SparkSession, data_dir: str) -> models.SavedModels:
    """Return all saved models."""
    return models.SavedModels(spark, tables.SAVED_MODELS.location(data_dir))
