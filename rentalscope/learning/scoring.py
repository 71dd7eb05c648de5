"""Score requests into probabilities, predicted classes and readable labels, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalscope import domain as d
from rentalscope.functions.numeric import literal_at
from rentalscope.learning.model import Model
from rentalscope.operators.encoding import build_request_features
from rentalscope.operators.requests import ACCEPTED, ERROR

PROBABILITIES = "probabilities"
TASK = "task"
PREDICTED = "predicted"

_BINARY_PREDICTION_SCHEMA = "struct<probabilidad double, etiqueta string>"
_MULTICLASS_PREDICTION_SCHEMA = (
    "struct<probabilidades array<double>, ganador int, etiqueta string>"
)
RESPONSE_SCHEMA = "request_id bigint, accepted boolean, error string, " + ", ".join(
    f"{task} {_BINARY_PREDICTION_SCHEMA if task in d.BINARY_LABELS else _MULTICLASS_PREDICTION_SCHEMA}"
    for task in d.LABELS
)


def score(requests_df: DataFrame, model: Model) -> DataFrame:
    """Add ``PROBABILITIES`` to rows with the twelve request fields. Nothing is fitted on them."""
    return requests_df.withColumn(
        PROBABILITIES, model.probabilities(build_request_features(model.inputs))
    )


def get_task_probabilities(task: str) -> Column:
    """Return the class probabilities of one task from a scored row."""
    return F.col(PROBABILITIES)[d.LABELS.index(task)]


def predict_class(probabilities: Column) -> Column:
    """Return the predicted class: 1 at p >= 0.5 for a binary task, else the first argmax."""
    argmax = F.array_position(probabilities, F.array_max(probabilities)) - 1
    return (
        F.when(F.array_size(probabilities) == 2, (probabilities[1] >= 0.5).cast("int"))
        .otherwise(argmax)
        .cast("int")
    )


def predicted_class_columns() -> list[Column]:
    """Return one predicted-class column per task, aliased to the task name."""
    return [
        predict_class(get_task_probabilities(task)).alias(task) for task in d.LABELS
    ]


def answer(task: str) -> Column:
    """Build a labelled prediction: a percentage if binary, else all probabilities and the class."""
    probabilities = get_task_probabilities(task)
    predicted_class = predict_class(probabilities)
    label_text = literal_at(d.PREDICTION_TEXTS[task], predicted_class).alias("etiqueta")
    if task in d.BINARY_LABELS:
        return F.struct((probabilities[1] * 100).alias("probabilidad"), label_text)
    return F.struct(
        probabilities.alias("probabilidades"),
        predicted_class.alias("ganador"),
        label_text,
    )


def explode_predictions(scored_df: DataFrame, tasks: Sequence[str]) -> DataFrame:
    """Return one row per request and task. ``tasks`` must be all binary or all multiclass."""
    task_structs = [
        F.struct(F.lit(task).alias(TASK), answer(task).alias("answer"))
        for task in tasks
    ]
    return scored_df.select(d.REQUEST_ID, F.inline(F.array(*task_structs))).select(
        d.REQUEST_ID, TASK, "answer.*"
    )


def explode_output_units(scored_df: DataFrame) -> DataFrame:
    """Return one row per request and output unit: class 1 for binary tasks, else every class."""
    return (
        scored_df.select(
            d.REQUEST_ID, F.posexplode_outer(PROBABILITIES).alias(TASK, "classes")
        )
        .select("*", F.posexplode("classes").alias("class_id", "probability"))
        .filter((F.array_size("classes") > 2) | (F.col("class_id") == 1))
        .select(
            d.REQUEST_ID,
            literal_at(d.LABELS, F.col(TASK)).alias(TASK),
            "class_id",
            "probability",
        )
    )


def build_responses(validated_df: DataFrame, model: Model) -> DataFrame:
    """Build the response to each validated request: eight predictions, or the rejection reason."""
    prediction_columns = [
        F.when(F.col(ACCEPTED), answer(task)).alias(task) for task in d.LABELS
    ]
    return score(validated_df, model).select(
        d.REQUEST_ID, ACCEPTED, ERROR, *prediction_columns
    )


def select_response_texts(responses_df: DataFrame) -> DataFrame:
    """Replace each prediction struct with its label text."""
    return responses_df.withColumns(
        {task: F.col(task)["etiqueta"] for task in d.LABELS}
    )
