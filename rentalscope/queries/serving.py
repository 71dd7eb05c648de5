"""Queries for model serving: profiles, requests, forms and predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalscope import domain as d
from rentalscope.learning import explanation, scoring
from rentalscope.operators import features, profiles, requests
from rentalscope.operators.distributions import Distributions
from rentalscope.operators.encoding import FEATURES, build_request_features
from rentalscope.operators.requests import ACCEPTED, CUSTOMER_FOUND, ERROR, FILM_FOUND
from rentalscope.plans import serving
from rentalscope.queries import inputs
from rentalscope.runtime import run_concurrently, new_scratch_folder
from rentalscope.sources import tables


def _scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    model = inputs.serving_model(spark, data_dir)
    return scoring.score(inputs.accepted_requests(spark, data_dir), model)


def film_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per film id: first-seen attributes, rental count and cast popularity."""
    return profiles.build_film_profiles(tables.NESTED_RENTALS.load(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per customer id: first-seen name, rental count and distinct genre count."""
    return profiles.build_customer_profiles(tables.NESTED_RENTALS.load(spark, data_dir))


def publish_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the film and customer listings, then read back their entries."""
    store = serving.Listings(spark, new_scratch_folder(spark, "listings"))
    store.publish(tables.NESTED_RENTALS.location(data_dir))
    return store.current().entries().select(*serving.ENTRY_COLUMNS, "record")


def publish_document_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both listings from the raw documents, then read back their profiles."""
    store = serving.DocumentListings(spark, new_scratch_folder(spark, "listings"))
    store.publish(tables.RENTAL_DOCS.location(data_dir))
    return store.current().entries().drop("record")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's twelve fields with defaults applied, or all null if it is rejected."""
    return inputs.validated_requests(spark, data_dir).drop(ERROR)


def request_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected requests by reason, with the lowest request id as an example."""
    rejected_df = inputs.validated_requests(spark, data_dir).filter(~F.col(ACCEPTED))
    return rejected_df.groupBy(ERROR).agg(
        F.count("*").alias("requests"), F.min(d.REQUEST_ID).alias("first_request_id")
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each predictor's drift between the training rentals and the valid requests."""
    baseline, recent = run_concurrently(
        spark,
        lambda: features.compute_predictor_distributions(
            inputs.rentals(spark, data_dir)
        ),
        lambda: Distributions.of(inputs.accepted_requests(spark, data_dir)),
    )
    return baseline.drift(recent).withColumnsRenamed(
        {"n_known": "rentals", "n_recent": "requests"}
    )


def prepare_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving model's feature vector for each valid request."""
    feature_vector = build_request_features(
        inputs.serving_model(spark, data_dir).inputs
    )
    return inputs.accepted_requests(spark, data_dir).select(
        d.REQUEST_ID, feature_vector.alias(FEATURES)
    )


def predict_request_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving model's sixteen output probabilities for each valid request."""
    return scoring.explode_output_units(_scored_requests(spark, data_dir))


def decode_binary_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid request's four binary predictions into a percentage and label text."""
    return scoring.explode_predictions(
        _scored_requests(spark, data_dir), d.BINARY_LABELS
    )


def decode_class_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid request's four multiclass predictions: probabilities, class and label text."""
    predictions_df = scoring.explode_predictions(
        _scored_requests(spark, data_dir), d.MULTICLASS_LABELS
    )
    probabilities = [F.col("probabilidades")[k].alias(f"p{k}") for k in range(3)]
    return predictions_df.select(
        d.REQUEST_ID, scoring.TASK, *probabilities, "ganador", "etiqueta"
    )


def score_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch scoring job and return each written response's label texts or error."""
    responses_df = serving.score_requests(
        spark,
        tables.SCORE_REQUESTS.location(data_dir),
        tables.SAVED_MODELS.location(data_dir),
        new_scratch_folder(spark, "responses"),
    )
    return scoring.select_response_texts(responses_df)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-field feature attributions for every prediction of each valid request."""
    model = inputs.serving_model(spark, data_dir)
    return explanation.explain(inputs.accepted_requests(spark, data_dir), model)


def fill_form_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a complete request from each form by joining its film and customer profiles."""
    return requests.fill_forms(
        tables.FORM_REQUESTS.load(spark, data_dir),
        film_profiles(spark, data_dir),
        customer_profiles(spark, data_dir),
    )


def score_form_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the eight labels for each form, using default values for unknown ids."""
    model = inputs.serving_model(spark, data_dir)
    scored_df = scoring.score(fill_form_requests(spark, data_dir), model)
    return scored_df.select(
        d.REQUEST_ID, FILM_FOUND, CUSTOMER_FOUND, *scoring.predicted_class_columns()
    )
