"""Z-score and min-max scaling of the predictors, computed as ``(value - center) / spread``.

MLlib's scalers are unsuitable: StandardScaler uses the sample standard deviation, and MinMaxScaler
maps a constant column to 0.5. A predictor with no non-null values is scaled by its business bounds.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalscope.domain import FEATURE_SPECS, ZSCORE
from rentalscope.operators.distributions import Distributions

FROM_DATA = "data"
FROM_BOUNDS = "bounds"
FROM_MODEL = "model"
SCALE_SCHEMA = (
    "variable string, kind string, center double, spread double, origin string"
)


class Scale(NamedTuple):
    """Fitted scaling parameters for one predictor."""

    variable: str
    kind: str
    center: float
    spread: float
    origin: str


def get_predictors_by_scaling(kind: str) -> list[str]:
    """Return the names of the predictors that use the given ``kind`` of scaling."""
    return [name for name, spec in FEATURE_SPECS.items() if spec.scaling == kind]


def fit_scales(
    dataset: DataFrame, variables: Iterable[str] = FEATURE_SPECS
) -> list[Scale]:
    """Fit scales for all ``variables`` in one pass over ``dataset``."""
    agg_exprs = [
        F.array(F.avg(name), F.stddev_pop(name), F.min(name), F.max(name)).alias(name)
        for name in variables
    ]
    stats_by_variable = dataset.agg(*agg_exprs).first().asDict()
    return [_build_scale(name, *stats) for name, stats in stats_by_variable.items()]


def fit_scales_from_distributions(distributions: Distributions) -> list[Scale]:
    """Fit scales for all predictors from their value counts."""
    stats_rows = distributions.normal_fit().drop("n").collect()
    stats_by_variable = {variable: stats for variable, *stats in stats_rows}
    return [
        _build_scale(name, *stats_by_variable.get(name, ())) for name in FEATURE_SPECS
    ]


def scales_from_bounds() -> list[Scale]:
    """Return scales fitted on only the lower and upper business bound of each predictor."""
    return [_build_scale(name) for name in FEATURE_SPECS]


def _build_scale(name: str, *stats: float | None) -> Scale:
    """Build a scale from mean, stddev, min and max, falling back to the business bounds.

    A constant column gets a spread of 1 so that it scales to 0.
    """
    kind, low, high, _ = FEATURE_SPECS[name]
    mean = (low + high) / 2
    stddev = (high - low) / 2
    origin = FROM_BOUNDS
    if stats and None not in stats:
        (mean, stddev, low, high), origin = stats, FROM_DATA
    if low == high:
        return Scale(name, kind, low, 1.0, origin)
    center, spread = (mean, stddev) if kind == ZSCORE else (low, high - low)
    return Scale(name, kind, center, spread, origin)


def rescale(value: Column, center: float, spread: float) -> Column:
    """Apply a fitted scale to ``value``. Values outside the fitted range are not clipped."""
    number = value.cast("double")
    return number if (center, spread) == (0, 1) else (number - center) / spread


def apply_scales(dataset: DataFrame, scales: Sequence[Scale]) -> DataFrame:
    """Replace each column listed in ``scales`` with its scaled values."""
    return dataset.withColumns(
        {s.variable: rescale(F.col(s.variable), s.center, s.spread) for s in scales}
    )
