"""Streaming job that scores prediction requests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rentalscope.domain import REQUEST_ID
from rentalscope.learning.scoring import build_responses
from rentalscope.operators.requests import validate
from rentalscope.plans.serving import RESPONSES, read_responses
from rentalscope.sources.models import load_serving_model
from rentalscope.sources.tables import SCORE_REQUESTS
from rentalscope.streaming.feed import Feed


@dataclass(frozen=True)
class ScoringStream:
    """Appends one JSON response per request to ``output``, matching the batch job's results."""

    spark: SparkSession
    output: str
    model: str

    def start(self, source: Feed) -> StreamingQuery:
        """Start or resume the query. A missing or incomplete model fails before any request is read."""
        serving_model = load_serving_model(self.spark, self.model)
        requests = source.once_each(
            validate(source.read(self.spark, SCORE_REQUESTS)), REQUEST_ID
        )
        writer = build_responses(requests, serving_model).writeStream.format("json")
        writer = writer.option("path", f"{self.output}/{RESPONSES}")
        return source.start(self.spark, writer, self.output)

    def read(self) -> DataFrame:
        """Return the responses written so far."""
        return read_responses(self.spark, self.output)
