"""Queries that evaluate the saved models on the labelled rental history."""

from pyspark.sql import DataFrame, SparkSession

from rentalscope.domain import RENTAL_ID
from rentalscope.learning import evaluation, scoring
from rentalscope.learning.evaluation import MODEL_NO
from rentalscope.operators import requests, sampling
from rentalscope.plans import training
from rentalscope.queries import inputs
from rentalscope.runtime import new_scratch_folder, spread
from rentalscope.sources.models import ModelStore


def _serving_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    model = inputs.serving_model(spark, data_dir)
    return evaluation.confusion(inputs.labelled_rentals(spark, data_dir), [model])


def predict_rental_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the eight labels for each rental with the serving model."""
    model = inputs.serving_model(spark, data_dir)
    rentals = spread(inputs.rentals_with_predictors(spark, data_dir))
    scored_df = scoring.score(requests.rentals_to_requests(rentals), model)
    return scored_df.select(RENTAL_ID, *scoring.predicted_class_columns())


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's accuracy and cross-entropy, per task and overall."""
    models = inputs.saved_models(spark, data_dir)
    return evaluation.task_scores(
        evaluation.confusion(inputs.labelled_rentals(spark, data_dir), models)
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved models by correct predictions and promote the best to main model."""
    models = inputs.saved_models(spark, data_dir)
    store = ModelStore(spark, new_scratch_folder(spark, "models"))
    return training.promote_best(
        inputs.labelled_rentals(spark, data_dir), models, store
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's confusion matrix for each task."""
    return _serving_confusion_matrix(spark, data_dir).drop(
        MODEL_NO, sampling.SUBSET, "total_loss"
    )


def class_f1_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's precision, recall and F1 per class, and macro F1 per task."""
    return evaluation.class_scores(_serving_confusion_matrix(spark, data_dir)).drop(
        MODEL_NO
    )


def binary_task_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's ROC AUC for each binary task."""
    model = inputs.serving_model(spark, data_dir)
    return evaluation.binary_auc(
        evaluation.binary_scores(inputs.labelled_rentals(spark, data_dir), model)
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the serving model's probability calibration on the binary tasks."""
    model = inputs.serving_model(spark, data_dir)
    return evaluation.calibration(
        evaluation.binary_scores(inputs.labelled_rentals(spark, data_dir), model)
    )
