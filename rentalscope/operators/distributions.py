"""Distribution statistics for each predictor: normal fit, normality test, histogram and Q-Q plot.

All statistics are derived from value counts. These are partially aggregated before the shuffle, so
even a heavily skewed value is a single row in later stages.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalscope.domain import FEATURE_SPECS
from rentalscope.functions import normal
from rentalscope.functions.numeric import literal_at, clamp, is_finite
from rentalscope.operators.history import RENTALS
from rentalscope.operators.ordering import (
    WEIGHT_BEFORE,
    WEIGHT_TOTAL,
    with_running_total,
)
from rentalscope.runtime import checkpoint

VARIABLE, VALUE = "variable", "value"

HISTOGRAM_BINS = 30
CURVE_POINTS = 200

# Runs of tied values are distributed across tasks in chunks of this many Q-Q points.
_POINTS_PER_CHUNK = 4096


def unpivot_finite_values(
    dataset: DataFrame,
    variables: Iterable[str] = FEATURE_SPECS,
    keep: Iterable[Column | str] = (),
) -> DataFrame:
    """Unpivot to one row per finite value, with the ``keep`` columns, variable name and value."""
    pairs = [
        F.struct(F.lit(name).alias(VARIABLE), F.col(name).cast("double").alias(VALUE))
        for name in variables
    ]
    return dataset.select(*keep, F.inline(F.array(*pairs))).filter(
        is_finite(F.col(VALUE))
    )


def aggregate_by_value(
    dataset: DataFrame, variables: Iterable[str], *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` grouped by variable and finite value.

    Equivalent to grouping ``unpivot_finite_values``, but shuffles variable indices, not names.
    """
    names = list(variables)
    values = F.array(*[F.col(name).cast("double") for name in names])
    return (
        dataset.select("*", F.posexplode(values).alias(VARIABLE, VALUE))
        .filter(is_finite(F.col(VALUE)))
        .groupBy(VARIABLE, VALUE)
        .agg(*aggregates)
        .withColumn(VARIABLE, literal_at(names, F.col(VARIABLE)))
    )


@dataclass(frozen=True)
class Distributions:
    """Statistics over ``counts``, a materialized table of rental counts per variable and value."""

    counts: DataFrame

    @classmethod
    def of(
        cls, dataset: DataFrame, variables: Iterable[str] = FEATURE_SPECS
    ) -> "Distributions":
        """Count the values of all ``variables`` in one pass over ``dataset``."""
        return cls(
            checkpoint(
                aggregate_by_value(dataset, variables, F.count("*").alias(RENTALS))
            )
        )

    def normal_fit(self) -> DataFrame:
        """Return ``n``, ``mean``, population ``sd``, ``minimum`` and ``maximum`` per variable."""
        value, weight = F.col(VALUE), F.col(RENTALS)
        low, high = F.min(value), F.max(value)
        mean = F.when(low == high, low).otherwise(F.sum(value * weight) / F.sum(weight))
        stats_df = self.counts.groupBy(VARIABLE).agg(
            F.sum(weight).alias("n"),
            mean.alias("mean"),
            low.alias("minimum"),
            high.alias("maximum"),
        )
        variance = F.sum(weight * (value - F.col("mean")) ** 2) / F.sum(weight)
        return (
            _join_variable_stats(self.counts, stats_df)
            .groupBy(*stats_df.columns)
            .agg(F.sqrt(variance).alias("sd"))
            .select(VARIABLE, "n", "mean", "sd", "minimum", "maximum")
        )

    def normality_test(self) -> DataFrame:
        """Run a two-sided Kolmogorov-Smirnov test of each variable against its normal fit.

        The mean and standard deviation are treated as known. A constant variable has no result.
        """
        fitted_cdf = normal.cdf(F.col("z"))
        ecdf_lower = F.col(WEIGHT_BEFORE) / F.col("n")
        ecdf_upper = (F.col(WEIGHT_BEFORE) + F.col(RENTALS)) / F.col("n")
        statistic = F.col("ks_statistic")
        distance = F.col("distance")
        p_value = clamp(normal.kolmogorov_tail(distance), 0.0, 1.0)
        return (
            _join_variable_stats(self._cumulative(), self.normal_fit())
            .withColumn("z", F.try_divide(F.col(VALUE) - F.col("mean"), F.col("sd")))
            .withColumn("fitted", fitted_cdf)
            .groupBy(VARIABLE, "n", "mean", "sd")
            .agg(
                F.max(
                    F.greatest(
                        ecdf_upper - F.col("fitted"), F.col("fitted") - ecdf_lower
                    )
                ).alias("ks_statistic")
            )
            .withColumn("distance", normal.kolmogorov_distance(statistic, F.col("n")))
            .select(VARIABLE, "n", "mean", "sd", statistic, p_value.alias("p_value"))
        )

    def histograms(self, bins: int = HISTOGRAM_BINS) -> DataFrame:
        """Return equal-width, left-closed bins from minimum to maximum, including empty bins.

        The last bin includes the maximum. A constant variable's range is padded by 0.5 each side.
        """
        low, high = F.min(VALUE), F.max(VALUE)
        margin = F.when(low == high, 0.5).otherwise(0.0)
        width = F.col("width")
        left_edges = F.transform(
            F.sequence(F.lit(0), F.lit(bins - 1)),
            lambda index: F.col("low") + index * width,
        )
        edges_df = (
            self.counts.groupBy(VARIABLE)
            .agg(
                (low - margin).alias("low"),
                (high + margin).alias("high"),
                F.sum(RENTALS).alias("n"),
            )
            .withColumn("width", (F.col("high") - F.col("low")) / bins)
            .withColumn("edges", F.array_append(left_edges, F.col("high")))
        )
        # Compare against the edges instead of dividing by the width, so that a value exactly on
        # an edge is assigned to the bin reported as starting there.
        n_edges_le_value = F.array_size(
            F.filter("edges", lambda edge: edge <= F.col(VALUE))
        )
        binned_df = _join_variable_stats(self.counts, edges_df).withColumn(
            "bin", F.least(n_edges_le_value, F.lit(bins)) - 1
        )
        all_bins_df = edges_df.withColumn(
            "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
        )
        rental_count = F.coalesce(F.sum(RENTALS), F.lit(0))
        return (
            binned_df.unionByName(all_bins_df, allowMissingColumns=True)
            .groupBy(
                VARIABLE,
                "bin",
                F.get("edges", F.col("bin")).alias("left_edge"),
                F.get("edges", F.col("bin") + 1).alias("right_edge"),
            )
            .agg(
                rental_count.alias(RENTALS),
                F.try_divide(rental_count, F.max(F.col("n") * width)).alias("density"),
            )
        )

    def normal_curves(self, points: int = CURVE_POINTS) -> DataFrame:
        """Evaluate the fitted normal density at evenly spaced points from minimum to maximum."""
        low, high = F.col("minimum"), F.col("maximum")
        density = normal.density(F.col("x"), F.col("mean"), F.col("sd"))
        return (
            self.normal_fit()
            .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
            .withColumn("x", low + F.col("point") * (high - low) / (points - 1))
            .select(VARIABLE, "point", "x", density.alias("density"))
        )

    def qq_points(self) -> DataFrame:
        """Return every observed value with its ascending rank and theoretical normal quantile."""
        return self._qq_points().select(VARIABLE, "position", "theoretical", "observed")

    def qq_fit(self) -> DataFrame:
        """Fit a least-squares line through each variable's Q-Q points."""
        return fit_qq_lines(self._qq_points())

    def qq_curve(self, points: int = CURVE_POINTS) -> DataFrame:
        """Return a fixed-size Q-Q plot, sampled at ``points`` evenly spaced probabilities."""

        def to_point_index(cumulative_count: Column) -> Column:
            return F.floor(cumulative_count / F.col(WEIGHT_TOTAL) * points + 0.5).cast(
                "int"
            )

        start = to_point_index(F.col(WEIGHT_BEFORE))
        end = to_point_index(F.col(WEIGHT_BEFORE) + F.col(RENTALS))
        theoretical = normal.quantile(F.col("probability")).alias("theoretical")
        return (
            self._cumulative()
            .filter(start < end)
            .withColumn("point", F.explode(F.sequence(start, end - 1)))
            .withColumn("probability", (F.col("point") + 0.5) / points)
            .select(
                VARIABLE,
                "point",
                "probability",
                theoretical,
                F.col(VALUE).alias("observed"),
            )
        )

    def drift(self, recent: "Distributions") -> DataFrame:
        """Measure the drift of each variable in ``recent`` against this baseline.

        ``ks_distance`` is the maximum absolute difference between the two empirical CDFs, and
        ``outside_share`` is the fraction of recent values outside the baseline range.
        """
        value = F.col(VALUE)
        baseline_count = F.col("known")
        recent_count = F.col("recent")
        union_df = self.counts.withColumnRenamed(RENTALS, "known").unionByName(
            recent.counts.withColumnRenamed(RENTALS, "recent"), allowMissingColumns=True
        )
        counts_df = (
            union_df.fillna(0)
            .groupBy(VARIABLE, VALUE)
            .agg(
                F.sum(baseline_count).alias("known"),
                F.sum(recent_count).alias("recent"),
            )
        )
        totals_df = counts_df.groupBy(VARIABLE).agg(
            F.sum(baseline_count).alias("n_known"),
            F.sum(recent_count).alias("n_recent"),
            F.min(F.when(baseline_count > 0, value)).alias("minimum"),
            F.max(F.when(baseline_count > 0, value)).alias("maximum"),
        )
        pmf_diff = F.try_divide(baseline_count, F.col("n_known")) - F.try_divide(
            recent_count, F.col("n_recent")
        )
        out_of_range_count = F.when(
            value.between(F.col("minimum"), F.col("maximum")), 0
        ).otherwise(recent_count)
        return (
            with_running_total(
                _join_variable_stats(counts_df, totals_df),
                [VALUE],
                pmf_diff,
                [VARIABLE],
            )
            .groupBy(VARIABLE, "n_known", "n_recent")
            .agg(
                F.max(F.abs(F.col(WEIGHT_BEFORE) + pmf_diff)).alias("ks_distance"),
                F.try_divide(F.sum(out_of_range_count), F.sum(recent_count)).alias(
                    "outside_share"
                ),
            )
        )

    def _cumulative(self) -> DataFrame:
        return with_running_total(self.counts, [VALUE], F.col(RENTALS), [VARIABLE])

    def _qq_points(self) -> DataFrame:
        ranges_df = self._cumulative().select(
            VARIABLE,
            F.col(VALUE).alias("observed"),
            F.col(WEIGHT_TOTAL).alias("n"),
            (F.col(WEIGHT_BEFORE) + 1).alias("first"),
            (F.col(WEIGHT_BEFORE) + F.col(RENTALS)).alias("last"),
        )
        # Set the partition count explicitly: chunks look tiny to AQE until they are exploded.
        num_partitions = int(
            ranges_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        chunks_df = _split_ranges(
            _split_ranges(ranges_df, _POINTS_PER_CHUNK**2), _POINTS_PER_CHUNK
        )
        median_rank = F.col("median_rank")
        return (
            chunks_df.repartition(num_partitions, VARIABLE, "first")
            .withColumn("position", F.explode(F.sequence("first", "last")))
            .withColumn(
                "median_rank",
                _uniform_order_statistic_median(F.col("position"), F.col("n")),
            )
            .withColumn("depth", normal.tail_depth(median_rank))
            .withColumn("theoretical", normal.quantile(median_rank, F.col("depth")))
        )


def fit_qq_lines(points_df: DataFrame) -> DataFrame:
    """Regress observed on theoretical per variable: slope, intercept and correlation ``r``."""
    y, x = F.col("observed"), F.col("theoretical")
    n = F.count("*")
    has_variance = F.min(y) < F.max(y)
    pearson = F.try_divide(F.covar_pop(y, x), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    slope = F.when(has_variance, F.try_divide(F.covar_pop(y, x), F.var_pop(x))).when(
        n > 1, 0.0
    )
    return points_df.groupBy(VARIABLE).agg(
        n.alias("n"),
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        F.when(has_variance, clamp(pearson, -1.0, 1.0)).alias("r"),
    )


def _join_variable_stats(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Broadcast join a statistics table that has one row per variable."""
    return df.join(F.broadcast(stats_df), VARIABLE)


def _split_ranges(ranges_df: DataFrame, chunk_size: int) -> DataFrame:
    """Split each ``first`` to ``last`` range into chunks of at most ``chunk_size`` positions."""
    chunks_df = ranges_df.withColumn(
        "first", F.explode(F.sequence("first", "last", F.lit(chunk_size)))
    )
    return chunks_df.withColumn(
        "last", F.least(F.col("last"), F.col("first") + (chunk_size - 1))
    )


def _uniform_order_statistic_median(position: Column, n: Column) -> Column:
    """Return Filliben's (1975) estimate of the median of a uniform order statistic."""
    last_median = F.pow(0.5, 1 / n)
    return (
        F.when(position == n, last_median)
        .when(position == 1, 1 - last_median)
        .otherwise((position - 0.3175) / (n + 0.365))
    )
