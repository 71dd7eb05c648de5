"""Exploratory statistics queries, all computed on unscaled values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalscope.domain import RENTAL_ID
from rentalscope.operators import (
    classes,
    distributions,
    features,
    matrices,
    sampling,
    sketches,
)
from rentalscope.operators.classes import Boxes
from rentalscope.operators.distributions import VALUE, Distributions
from rentalscope.plans import exploration
from rentalscope.queries import inputs
from rentalscope.runtime import run_concurrently, new_scratch_folder, spread
from rentalscope.sources.datasets import PARQUET, DatasetStore


def _compute_matrices(spark: SparkSession, data_dir: str, metric_col: str) -> DataFrame:
    cells_df = matrices.association_matrices(inputs.labelled_rentals(spark, data_dir))
    return cells_df.select(*matrices.CELL, F.col(metric_col).alias(VALUE))


def _load_distributions(spark: SparkSession, data_dir: str) -> Distributions:
    return features.compute_predictor_distributions(inputs.rentals(spark, data_dir))


def covariance_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute separate sample covariance matrices for the predictors and the labels."""
    return _compute_matrices(spark, data_dir, matrices.COVARIANCE)


def correlation_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute separate Pearson correlation matrices for the predictors and the labels."""
    return _compute_matrices(spark, data_dir, matrices.CORRELATION)


def observed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the predictors to long format for plotting, with one row per rental and variable."""
    return distributions.unpivot_finite_values(
        inputs.rentals_with_predictors(spark, data_dir), keep=[RENTAL_ID]
    )


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a normal distribution to each predictor and run a Kolmogorov-Smirnov test on the fit."""
    return _load_distributions(spark, data_dir).normality_test()


def density_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin density histogram for each predictor."""
    return _load_distributions(spark, data_dir).histograms()


def normal_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each predictor's fitted normal density at 200 points, as a histogram overlay."""
    return _load_distributions(spark, data_dir).normal_curves()


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each predictor's sorted values with their theoretical normal quantiles."""
    return _load_distributions(spark, data_dir).qq_points()


def qq_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a line to each predictor's Q-Q points and report the goodness of fit."""
    return _load_distributions(spark, data_dir).qq_fit()


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per predictor, label and class."""
    return Boxes.of(spread(inputs.labelled_rentals(spark, data_dir))).summaries()


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier values beyond each box plot's whiskers, with their counts."""
    return Boxes.of(spread(inputs.labelled_rentals(spark, data_dir))).outliers()


def predictor_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each individual predictor separates each label's classes, from 0 to 1."""
    return classes.separation(spread(inputs.labelled_rentals(spark, data_dir)))


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample rentals once for all 24 scatter plots, with features computed on the full history."""
    rentals_df = inputs.rentals(spark, data_dir)
    labelled_df, sample_filter = run_concurrently(
        spark,
        lambda: features.with_predictors_and_labels(rentals_df),
        lambda: sampling.build_sample_filter(rentals_df),
    )
    return classes.scatter_points(labelled_df.filter(sample_filter))


def explore_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the base dataset, run the exploration job on it, and return the index of figures."""
    store = DatasetStore(spark, new_scratch_folder(spark, "datasets"), PARQUET)
    with store.new_version() as version:
        version.write_base(inputs.base_dataset(spark, data_dir))
    return exploration.explore(store, new_scratch_folder(spark, "exploration")).read()


def approx_label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue and duration label thresholds with a rank error of 0.001."""
    return sketches.estimate_label_thresholds(inputs.rentals(spark, data_dir))


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of customers, films and actors using sketches."""
    return sketches.estimate_distinct_entities(inputs.rentals(spark, data_dir))


def approx_box_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each box plot with a rank error of 0.005."""
    return sketches.estimate_box_quartiles(
        spread(inputs.labelled_rentals(spark, data_dir))
    )


def approx_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 200-point Q-Q curve for each predictor, regardless of the number of rentals."""
    return _load_distributions(spark, data_dir).qq_curve()
