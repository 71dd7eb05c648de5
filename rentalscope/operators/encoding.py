"""One-hot encoding, the model dataset, and feature vectors for network training and serving."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalscope import domain as d
from rentalscope.errors import InvalidModelError, RentalScopeError
from rentalscope.operators import features
from rentalscope.operators.history import RENTALS
from rentalscope.operators.lookup import Lookup
from rentalscope.operators.scaling import (
    FROM_MODEL,
    Scale,
    apply_scales,
    fit_scales,
    rescale,
)
from rentalscope.runtime import run_concurrently

GENRE_FLAGS = "genre_flags"
RATING_FLAGS = "rating_flags"
GENRE_PREFIX, RATING_PREFIX = "cat_", "clas_"
FEATURES, TARGETS = "features", "targets"

# Numeric inputs, in base dataset column order. They precede the one-hot indicators.
NUMERIC_INPUTS = tuple(
    c for c in d.BASE_COLUMNS if c in d.FEATURE_SPECS or c == d.GENRE_CODE
)

MODEL_COLUMNS = (
    *[name for name in d.BASE_COLUMNS if name not in (d.GENRE, d.RATING)],
    d.GENRE,
    d.RATING,
    GENRE_FLAGS,
    RATING_FLAGS,
)

# Human-readable columns that identify a rental. They are not used for training or evaluation.
DESCRIPTIVE_COLUMNS = (d.CUSTOMER, d.FILM, d.TITLE, d.RENTED_AT, d.CAST)

# Default limit on one-hot indicators, since each one needs a row of weights in the network.
MAX_INDICATORS = 100_000


class InputSlot(NamedTuple):
    """One entry of a network's input vector: ``(raw feature - center) / spread``."""

    feature: str
    center: float = 0.0
    spread: float = 1.0


def one_hot(rentals: DataFrame) -> DataFrame:
    """One-hot encode genre and rating, with no limit on cardinality.

    No values are collected to the driver. ``features.build_vocabulary`` gives the indicator order.
    """

    def fit_one_hot(
        input_col: str, output_col: str, df: DataFrame
    ) -> features.Transform:
        vocabulary_df = features.build_vocabulary(df, input_col, output_col)
        lookup = Lookup(vocabulary_df, [input_col], [output_col], weight=RENTALS)
        size = vocabulary_df.count()
        position = F.coalesce(F.col(output_col) + 1, F.lit(0)).cast("int")
        return lambda df: lookup.attach(df).withColumn(
            output_col, _one_hot_vector(position, size)
        )

    steps = partial(fit_one_hot, d.GENRE, GENRE_FLAGS), partial(
        fit_one_hot, d.RATING, RATING_FLAGS
    )
    return features.enrich(rentals, *steps).select(
        *rentals.columns, GENRE_FLAGS, RATING_FLAGS
    )


class Vocabularies(NamedTuple):
    """A network's genre and rating vocabularies for one-hot encoding, in code point order."""

    genres: tuple[str, ...]
    ratings: tuple[str, ...]

    @classmethod
    def fit(
        cls, rentals: DataFrame, max_indicators: int = MAX_INDICATORS
    ) -> "Vocabularies":
        """Collect all distinct values, however rare. Raise if they exceed ``max_indicators``."""
        distinct_df = rentals.select(
            F.posexplode(F.array(d.GENRE, d.RATING))
        ).distinct()
        rows = distinct_df.orderBy("pos", "col").take(max_indicators + 1)
        if len(rows) > max_indicators:
            raise RentalScopeError(
                f"{d.GENRE} and {d.RATING} have over {max_indicators} distinct values, too many "
                "for a network input each. Check that they are categories, or raise max_indicators."
            )
        return cls(
            *[
                tuple(value for pos, value in rows if pos == col_index)
                for col_index in (0, 1)
            ]
        )

    def encode(self, rentals: DataFrame) -> DataFrame:
        """Add the genre and rating one-hot vectors. Out-of-vocabulary values encode as all zeros."""
        encodings = {
            GENRE_FLAGS: (d.GENRE, self.genres),
            RATING_FLAGS: (d.RATING, self.ratings),
        }
        return rentals.withColumns(
            {
                name: _one_hot_vector(_vocabulary_index(F.col(c), v), len(v))
                for name, (c, v) in encodings.items()
            }
        )


def _vocabulary_index(value: Column, vocabulary: Sequence[str]) -> Column:
    """Return the one-based index of ``value`` in ``vocabulary``, or 0 if null or not found."""
    vocabulary_array = F.lit(list(vocabulary)).cast("array<string>")
    return F.coalesce(F.array_position(vocabulary_array, value), F.lit(0)).cast("int")


def _one_hot_vector(position: Column, size: int) -> Column:
    # Slicing the constant array 0..0 1 0..0 takes one copy per row, regardless of vocabulary size.
    zeros = F.array_repeat(F.lit(0), size)
    return F.slice(F.concat(zeros, F.array(F.lit(1)), zeros), size + 2 - position, size)


def format_cast_names(names: Column) -> Column:
    """Join an array of names into a comma-separated string."""
    return F.concat_ws(", ", names)


def model_dataset(base_df: DataFrame) -> DataFrame:
    """Scale predictors, one-hot encode and format the cast. Labels and genre code are unchanged."""
    fit_tasks = partial(fit_scales, base_df), partial(one_hot, base_df)
    scales, encoded_df = run_concurrently(base_df.sparkSession, *fit_tasks)
    return _select_model_columns(apply_scales(encoded_df, scales))


def _select_model_columns(encoded_df: DataFrame) -> DataFrame:
    """Select ``MODEL_COLUMNS``, of which only ``DESCRIPTIVE_COLUMNS`` are optional."""
    missing_columns = set(DESCRIPTIVE_COLUMNS) - set(encoded_df.columns)
    if d.CAST not in missing_columns:
        encoded_df = encoded_df.withColumn(d.CAST, format_cast_names(F.col(d.CAST)))
    return encoded_df.select(
        *[name for name in MODEL_COLUMNS if name not in missing_columns]
    )


@dataclass(frozen=True)
class Encoder:
    """Scales and vocabularies fitted on a base dataset, used to encode new rows consistently."""

    scales: Sequence[Scale]
    vocabularies: Vocabularies

    @classmethod
    def fit(cls, base_df: DataFrame, max_indicators: int = MAX_INDICATORS) -> "Encoder":
        """Fit on all rows of ``base_df``. Pass only training rows to avoid data leakage."""
        fit_tasks = partial(fit_scales, base_df), partial(
            Vocabularies.fit, base_df, max_indicators
        )
        return cls(*run_concurrently(base_df.sparkSession, *fit_tasks))

    def model_dataset(self, base_df: DataFrame) -> DataFrame:
        """Like the ``model_dataset`` function, but using this encoder's scales and vocabularies."""
        return _select_model_columns(
            self.vocabularies.encode(apply_scales(base_df, self.scales))
        )

    @property
    def inputs(self) -> tuple[InputSlot, ...]:
        """The input slots of ``assemble_features``, with the scaling to reapply at serving time."""
        scaling = {
            scale.variable: (scale.center, scale.spread) for scale in self.scales
        }
        return (
            *[InputSlot(name, *scaling.get(name, ())) for name in NUMERIC_INPUTS],
            *[InputSlot(GENRE_PREFIX + genre) for genre in self.vocabularies.genres],
            *[
                InputSlot(RATING_PREFIX + rating)
                for rating in self.vocabularies.ratings
            ],
        )


def assemble_features(model_df: DataFrame) -> DataFrame:
    """Build each rental's feature vector and targets. Inputs are selected by name, not inferred."""
    parts = F.array(*NUMERIC_INPUTS), F.col(GENRE_FLAGS), F.col(RATING_FLAGS)
    return model_df.select(
        d.RENTAL_ID,
        F.concat(*[part.cast("array<float>") for part in parts]).alias(FEATURES),
        F.array(*d.LABELS).alias(TARGETS),
    )


def get_input_vocabularies(inputs: Sequence[InputSlot]) -> Vocabularies:
    """Return the genre and rating vocabularies of a network's one-hot inputs."""

    def get_categories(prefix: str) -> tuple[str, ...]:
        names = [slot.feature for slot in inputs if slot.feature.startswith(prefix)]
        return tuple(sorted(name.removeprefix(prefix) for name in names))

    return Vocabularies(get_categories(GENRE_PREFIX), get_categories(RATING_PREFIX))


def get_input_scales(inputs: Sequence[InputSlot]) -> list[Scale]:
    """Return the scales that a network applies to the predictors."""
    return [
        Scale(name, d.FEATURE_SPECS[name].scaling, center, spread, FROM_MODEL)
        for name, center, spread in inputs
        if name in d.FEATURE_SPECS
    ]


def encode_genre(genre: Column, genres: Sequence[str]) -> Column:
    """Return the zero-based index of ``genre`` in ``genres``. Unknown genres also map to 0."""
    return F.greatest(_vocabulary_index(genre, genres) - 1, F.lit(0))


def build_request_features(inputs: Sequence[InputSlot]) -> Column:
    """Build a feature vector from the twelve request fields, in the network's input order."""
    genre = F.col(d.REQUEST_GENRE)
    rating = F.col(d.REQUEST_RATING)

    def get_raw_feature(feature: str) -> Column:
        if feature in d.FEATURE_SPECS:
            return F.col(feature)
        if feature == d.GENRE_CODE:
            return encode_genre(genre, get_input_vocabularies(inputs).genres)
        if feature.startswith(GENRE_PREFIX):
            return genre.eqNullSafe(feature.removeprefix(GENRE_PREFIX))
        if feature.startswith(RATING_PREFIX):
            return rating.eqNullSafe(feature.removeprefix(RATING_PREFIX))
        raise InvalidModelError(
            f"The model needs the input {feature!r}, which no request has."
        )

    return F.array(
        *[
            rescale(get_raw_feature(slot.feature), slot.center, slot.spread)
            for slot in inputs
        ]
    )
