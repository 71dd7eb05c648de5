"""Single-pass approximations with bounded error, for datasets where exact results are too slow.

Sketches are built map-side and have a bounded size, so only sketches are shuffled. They are merged
in a two-stage salted aggregation, so that no single task receives a sketch from every other task.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rentalscope import domain as d
from rentalscope.functions.numeric import literal_at
from rentalscope.operators.classes import BOX, CLASS_ID, LABEL, QUARTILES
from rentalscope.operators.distributions import VARIABLE

# The theta sketch keeps the 2^15 lowest hashes, which gives a standard error of 0.55% and an
# estimate that is unaffected by duplicates or row order.
_DISTINCT_SKETCH_BITS = 15
# KLL sketches of these sizes have a rank error below 0.0014 and 0.0004 with 99% confidence.
_QUANTILE_SKETCH_SIZE = 2048
_THRESHOLD_SKETCH_SIZE = 8192
# Limits each merge to at most 1,000 sketches for jobs of up to 500,000 tasks.
_NUM_SALT_BUCKETS = 512


def _group_with_salt(df: DataFrame, *keys: str) -> GroupedData:
    """Group ``df`` by ``keys`` and a salt derived from the partition id."""
    return df.withColumn("branch", F.spark_partition_id() % _NUM_SALT_BUCKETS).groupBy(
        "branch", *keys
    )


def estimate_label_thresholds(rentals: DataFrame) -> DataFrame:
    """Estimate the revenue threshold per genre and the overall median rental duration."""

    def estimate_quantile(variable: str, scope: Column, quantile: float) -> DataFrame:
        values = rentals.select(
            scope.alias("scope"), F.col(variable).cast("double").alias("value")
        )
        sketch = F.kll_sketch_agg_double("value", _THRESHOLD_SKETCH_SIZE).alias(
            "sketch"
        )
        merged_sketch = F.kll_merge_agg_double("sketch", _THRESHOLD_SKETCH_SIZE).alias(
            "sketch"
        )
        sketches_df = (
            _group_with_salt(values, "scope")
            .agg(sketch)
            .groupBy("scope")
            .agg(merged_sketch)
        )
        return sketches_df.select(
            F.lit(variable).alias(VARIABLE),
            "scope",
            F.lit(quantile).alias("quantile"),
            F.kll_sketch_get_n_double("sketch").alias("n"),
            F.kll_sketch_get_quantile_double("sketch", F.lit(quantile)).alias(
                "threshold"
            ),
        )

    revenue_thresholds = estimate_quantile(
        d.REVENUE, F.col(d.GENRE), d.HIGH_REVENUE_QUANTILE
    )
    return revenue_thresholds.unionByName(
        estimate_quantile(d.RENTAL_DAYS, F.lit("all"), 0.5)
    )


def estimate_distinct_entities(rentals: DataFrame) -> DataFrame:
    """Return occurrence counts and approximate distinct counts of customers, films and actors."""

    def estimate_cardinality(entity: str, name_col: Column) -> DataFrame:
        # Hash the names first: the sketch skips empty strings, which are valid names here.
        sketch = F.theta_sketch_agg(F.xxhash64("name"), _DISTINCT_SKETCH_BITS).alias(
            "sketch"
        )
        names = rentals.select(name_col.alias("name")).dropna()
        merged_sketch = F.theta_union_agg("sketch", _DISTINCT_SKETCH_BITS)
        return (_group_with_salt(names).agg(sketch, F.count("*").alias("n"))).agg(
            F.lit(entity).alias("entity"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("occurrences"),
            F.theta_sketch_estimate(merged_sketch).alias("distinct_estimate"),
        )

    return (
        estimate_cardinality("clientes", F.col(d.CUSTOMER))
        .unionByName(estimate_cardinality("peliculas", F.col(d.FILM)))
        .unionByName(estimate_cardinality("actores", F.explode_outer(d.CAST)))
    )


def estimate_box_quartiles(
    dataset: DataFrame, variables: Iterable[str] = d.FEATURE_SPECS
) -> DataFrame:
    """Compute the exact count, min and max and approximate quartiles per variable and label class.

    Instead of updating one sketch per label, each value updates two: one for its combination of
    binary classes and one for its multiclass combination. These are then merged per class.
    """

    def build_class_key(labels: Sequence[str]) -> Column:
        return F.array(
            *[F.col(label) if label in labels else F.lit(None) for label in d.LABELS]
        )

    def summarize(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias(VARIABLE),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
            F.kll_sketch_agg_double(value, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )

    class_keys = F.array(
        build_class_key(d.BINARY_LABELS), build_class_key(d.MULTICLASS_LABELS)
    )
    quartiles = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name)
        for name, p in QUARTILES.items()
    ]
    return (
        _group_with_salt(
            dataset.withColumn("classes", F.explode(class_keys)), "classes"
        )
        .agg(F.array(*map(summarize, variables)).alias("summaries"))
        .select("classes", F.inline("summaries"))
        .select("*", F.posexplode("classes").alias(LABEL, CLASS_ID))
        .filter(F.col(CLASS_ID).isNotNull())
        .groupBy(literal_at(d.LABELS, F.col(LABEL)).alias(LABEL), CLASS_ID, VARIABLE)
        .agg(
            F.min("minimum").alias("minimum"),
            F.max("maximum").alias("maximum"),
            F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .withColumn("n", F.kll_sketch_get_n_double("sketch"))
        .select(*BOX, "n", "minimum", *quartiles, "maximum")
    )
