"""Build the base dataset: cleaned rentals with historical features and eight labels.

A feature that depends on the full history is an ``Enrichment``: it aggregates the rentals and
returns a transform that adds the result to each row. ``enrich`` runs the aggregations concurrently
and chains the transforms into one plan, so only the requested features are computed.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalscope import domain as d
from rentalscope.functions import labels
from rentalscope.operators import history
from rentalscope.operators.distributions import Distributions, aggregate_by_value
from rentalscope.operators.history import ACTOR, APPEARANCES, RENTALS
from rentalscope.operators.lookup import Lookup
from rentalscope.operators.ordering import with_row_number
from rentalscope.runtime import checkpoint, run_concurrently

Transform = Callable[[DataFrame], DataFrame]
Enrichment = Callable[[DataFrame], Transform]

_FILM_CAST_KEY = ("_billing_high", "_billing_low")
_FILM_CAST_COLUMNS = (d.FILM, d.CAST)
# These columns make up most of a row's size and are constant within a (film, cast) pair.
_FILM_CAST_TEXT_COLUMNS = (d.FILM, d.TITLE, d.CAST)


def enrich(
    rentals: DataFrame, *enrichments: Enrichment, within: DataFrame | None = None
) -> DataFrame:
    """Apply all ``enrichments`` to ``rentals``, preserving the row count.

    If ``within`` is given, features are computed over that history, which must include ``rentals``.
    """
    history_df = rentals if within is None else within
    transforms = run_concurrently(
        rentals.sparkSession, *[partial(fit, history_df) for fit in enrichments]
    )
    return reduce(DataFrame.transform, transforms, rentals)


def film_counts(rentals: DataFrame) -> Transform:
    """Return a transform that adds the film's rental count."""
    counts_df = history.count_film_rentals(rentals)
    return Lookup(counts_df, [d.FILM], [d.FILM_RENTALS], weight=d.FILM_RENTALS).attach


def _with_film_cast_key(
    df: DataFrame, columns: Sequence[str] = _FILM_CAST_COLUMNS
) -> DataFrame:
    """Add a 128-bit hash of ``columns`` to use as a compact join key."""
    # xxhash64 skips nulls, so include the cast size and null flags to tell the columns apart.
    discriminators = F.array_size(d.CAST), *map(F.isnull, columns)
    hash_columns = {
        name: F.xxhash64(F.lit(name), *discriminators, *columns)
        for name in _FILM_CAST_KEY
    }
    return df.withColumns(hash_columns)


def _count_film_cast_pairs(
    rentals: DataFrame, columns: Sequence[str] = _FILM_CAST_COLUMNS
) -> DataFrame:
    """Count rentals per distinct combination of ``columns`` and add its hash key."""
    return checkpoint(
        _with_film_cast_key(history.count_rentals(rentals, *columns), columns)
    )


def _compute_film_cast_stats(rentals: DataFrame) -> DataFrame:
    """Compute the rental count, film rental count and cast popularity per (film, cast) pair.

    Aggregating first explodes each cast once per pair instead of once per rental.
    """
    film_lookup, cast_popularity_df = _compute_film_and_cast_popularity(
        _count_film_cast_pairs(rentals), d.FILM, RENTALS
    )
    return film_lookup.attach(cast_popularity_df, spread_by=_FILM_CAST_KEY[0])


def _compute_film_and_cast_popularity(
    film_cast_df: DataFrame, *keep: str
) -> tuple[Lookup, DataFrame]:
    """Return a lookup of rentals per film, and cast popularity grouped by hash key and ``keep``."""
    credits_df = film_cast_df.withColumn(ACTOR, F.explode_outer(d.CAST)).fillna(
        {ACTOR: ""}
    )

    def build_count_lookup(df: DataFrame, key: str, output_col: str) -> Lookup:
        counts_df = df.groupBy(key).agg(
            F.sum(RENTALS).alias(output_col), F.count("*").alias("rows")
        )
        return Lookup(counts_df, [key], [output_col], weight="rows")

    film_lookup, actor_lookup = run_concurrently(
        film_cast_df.sparkSession,
        partial(build_count_lookup, film_cast_df, d.FILM, d.FILM_RENTALS),
        partial(build_count_lookup, credits_df, ACTOR, APPEARANCES),
    )
    appearances = F.when(F.col(ACTOR) != "", F.col(APPEARANCES)).otherwise(0)
    return film_lookup, (
        actor_lookup.attach(credits_df, spread_by=_FILM_CAST_KEY[0])
        .groupBy(*_FILM_CAST_KEY, *keep)
        .agg((F.sum(appearances) / F.count("*")).alias(d.CAST_POPULARITY))
    )


def film_and_cast_popularity(rentals: DataFrame) -> Transform:
    """Return a transform that adds the film's rental count and cast popularity in one join.

    Cast popularity is the mean appearance count of the actors listed on that row.
    """
    value_cols = [d.FILM_RENTALS, d.CAST_POPULARITY]
    lookup = Lookup(
        _compute_film_cast_stats(rentals), _FILM_CAST_KEY, value_cols, weight=RENTALS
    )
    return lambda df: lookup.attach(_with_film_cast_key(df)).drop(*_FILM_CAST_KEY)


def _replace_text_with_key(rentals: DataFrame) -> Transform:
    """Return a transform that replaces film, title and cast with a hash to reduce shuffle size."""
    return lambda df: _with_film_cast_key(df, _FILM_CAST_TEXT_COLUMNS).drop(
        *_FILM_CAST_TEXT_COLUMNS
    )


def _restore_text_with_popularity(rentals: DataFrame) -> Transform:
    """Return a transform that restores the text columns and adds film and cast popularity.

    Both come from a single join. Each partition is then sorted by hash key: a large history has
    too many distinct strings for dictionary encoding, so repeats only compress when adjacent.
    """
    film_cast_df = _count_film_cast_pairs(rentals, _FILM_CAST_TEXT_COLUMNS)
    film_lookup, cast_popularity_df = _compute_film_and_cast_popularity(film_cast_df)
    film_counts_df = film_lookup.attach(
        film_cast_df.select(*_FILM_CAST_KEY, d.FILM), spread_by=_FILM_CAST_KEY[0]
    )
    lookup_df = film_cast_df.join(
        cast_popularity_df.join(film_counts_df.drop(d.FILM), [*_FILM_CAST_KEY]),
        [*_FILM_CAST_KEY],
    )
    value_cols = [*_FILM_CAST_TEXT_COLUMNS, d.FILM_RENTALS, d.CAST_POPULARITY]
    lookup = Lookup(lookup_df, _FILM_CAST_KEY, value_cols, weight=RENTALS)
    sort_key = _FILM_CAST_KEY[0]
    return (
        lambda df: lookup.attach(df)
        .sortWithinPartitions(sort_key)
        .drop(*_FILM_CAST_KEY)
    )


def customer_counts(rentals: DataFrame) -> Transform:
    """Return a transform that adds the customer's rental count and distinct genre count."""
    value_cols = [d.CUSTOMER_RENTALS, d.GENRE_VARIETY]
    counts_df = history.customer_rental_counts(rentals)
    return Lookup(counts_df, [d.CUSTOMER], value_cols, weight=d.CUSTOMER_RENTALS).attach


def customer_habits(rentals: DataFrame) -> Transform:
    """Return a transform that adds ``customer_counts`` and genre preference in one join."""
    genre_rentals_col = history.GENRE_RENTALS
    mean_col = history.CUSTOMER_MEAN
    lookup = Lookup(
        history.count_customer_genre_rentals(rentals),
        [d.CUSTOMER, d.GENRE],
        [genre_rentals_col, mean_col, d.CUSTOMER_RENTALS, d.GENRE_VARIETY],
        weight=genre_rentals_col,
    )
    is_preferred = labels.prefers_genre(F.col(genre_rentals_col), F.col(mean_col))
    return lambda df: lookup.attach(df).withColumn(d.PREFERS_GENRE, is_preferred)


def build_vocabulary(
    rentals: DataFrame, column: str, index_col: str = "code"
) -> DataFrame:
    """Return the distinct values of ``column`` with their rental count and zero-based index."""
    return with_row_number(
        history.count_rentals(rentals, column), [column], index_col, start=0
    )


def make_index_encoder(column: str, index_col: str) -> Enrichment:
    """Return an enrichment that encodes ``column`` as its zero-based index in sorted order."""

    def fit(rentals: DataFrame) -> Transform:
        return Lookup(
            build_vocabulary(rentals, column, index_col),
            [column],
            [index_col],
            weight=RENTALS,
        ).attach

    return fit


def high_revenue(rentals: DataFrame) -> Transform:
    """Return a transform that adds the genre's revenue threshold and flags rentals reaching it."""
    threshold_col = history.GENRE_THRESHOLD
    lookup = Lookup(
        history.compute_revenue_thresholds(rentals),
        [d.GENRE],
        [threshold_col],
        weight="n",
    )
    label = labels.label_high_revenue(F.col(d.REVENUE), F.col(threshold_col))
    return lambda df: lookup.attach(df).withColumn(d.HIGH_REVENUE, label)


def long_rental(rentals: DataFrame) -> Transform:
    """Return a transform that adds the overall median duration and flags rentals exceeding it."""
    median = F.lit(history.compute_median_days(rentals)).cast("double")
    label = labels.label_long_rental(F.col(d.RENTAL_DAYS), median)
    return lambda df: df.withColumns(
        {history.MEDIAN_DAYS: median, d.LONG_RENTAL: label}
    )


def with_own_labels(rentals: DataFrame) -> DataFrame:
    """Add the row-level labels: weekend, price band and audience."""
    return rentals.withColumns(
        {
            d.WEEKEND: labels.label_weekend(F.col(d.RENTED_AT)),
            d.PRICE_BAND: labels.label_price_band(F.col(d.PRICE)),
            d.AUDIENCE: labels.label_audience(F.col(d.RATING)),
        }
    )


def with_tier_labels(rentals: DataFrame) -> DataFrame:
    """Add the loyalty and film popularity labels, derived from customer and film rental counts."""
    return rentals.withColumns(
        {
            d.LOYALTY: labels.loyalty(F.col(d.CUSTOMER_RENTALS)),
            d.FILM_POPULARITY: labels.film_popularity(F.col(d.FILM_RENTALS)),
        }
    )


def with_predictors(rentals: DataFrame) -> DataFrame:
    """Return the cleaned rentals with all ten predictors."""
    return enrich(rentals, film_and_cast_popularity, customer_counts)


def with_serving_predictors(rentals: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add the predictors to cleaned rentals as serving would compute them from ``history_df``.

    Unseen films and customers get the request defaults, and unseen actors count as 0.
    """

    def build_cast_lookup() -> Lookup:
        film_cast_df = _count_film_cast_pairs(rentals)
        credits_df = film_cast_df.withColumn(ACTOR, F.explode_outer(d.CAST))
        actor_lookup = Lookup.as_asked_for(
            credits_df, history.count_actor_appearances(history_df), ACTOR
        )
        mean_appearances = F.avg(F.coalesce(APPEARANCES, F.lit(0))).alias(
            d.CAST_POPULARITY
        )
        cast_popularity_df = (
            actor_lookup.attach(credits_df, _FILM_CAST_KEY[0])
            .groupBy(*_FILM_CAST_KEY, RENTALS)
            .agg(mean_appearances)
        )
        return Lookup(
            cast_popularity_df, _FILM_CAST_KEY, [d.CAST_POPULARITY], weight=RENTALS
        )

    lookups = run_concurrently(
        rentals.sparkSession,
        build_cast_lookup,
        partial(
            Lookup.as_asked_for, rentals, history.count_film_rentals(history_df), d.FILM
        ),
        partial(
            Lookup.as_asked_for,
            rentals,
            history.customer_rental_counts(history_df),
            d.CUSTOMER,
        ),
    )
    enriched_df = reduce(
        lambda df, lookup: lookup.attach(df), lookups, _with_film_cast_key(rentals)
    )
    count_cols = d.FILM_RENTALS, d.CUSTOMER_RENTALS, d.GENRE_VARIETY
    return enriched_df.drop(*_FILM_CAST_KEY).fillna(
        {c: int(d.REQUEST_DEFAULTS[c]) for c in count_cols}
    )


def compute_predictor_distributions(rentals: DataFrame) -> Distributions:
    """Compute the distributions of ``with_predictors`` without shuffling or joining rental rows.

    The features of a customer or (film, cast) pair repeat once per rental, so their frequencies
    can be derived from the aggregates alone.
    """
    customer_features = d.CUSTOMER_RENTALS, d.GENRE_VARIETY
    film_cast_features = d.FILM_RENTALS, d.CAST_POPULARITY
    row_features = [
        name
        for name in d.FEATURE_SPECS
        if name not in customer_features + film_cast_features
    ]

    def count_values(
        aggregate: Transform, variables: Sequence[str], weight: Column
    ) -> DataFrame:
        weighted_count = F.sum(weight).alias(RENTALS)
        return checkpoint(
            aggregate_by_value(aggregate(rentals), variables, weighted_count)
        )

    count_dfs = run_concurrently(
        rentals.sparkSession,
        partial(
            count_values, _compute_film_cast_stats, film_cast_features, F.col(RENTALS)
        ),
        partial(
            count_values,
            history.customer_rental_counts,
            customer_features,
            F.col(d.CUSTOMER_RENTALS),
        ),
        partial(count_values, lambda df: df, row_features, F.lit(1)),
    )
    return Distributions(reduce(DataFrame.unionByName, count_dfs))


def _enrich_and_label(
    rentals: DataFrame,
    film_features: Enrichment,
    *extra_enrichments: Enrichment,
    within: DataFrame | None = None,
) -> DataFrame:
    enrichments = (
        film_features,
        customer_habits,
        high_revenue,
        long_rental,
        *extra_enrichments,
    )
    enriched_df = enrich(rentals, *enrichments, within=within)
    return enriched_df.transform(with_own_labels).transform(with_tier_labels)


def with_labels(rentals: DataFrame, within: DataFrame | None = None) -> DataFrame:
    """Return the cleaned rentals with all eight labels, none of which requires the cast.

    If ``within`` is given, counts and thresholds come from it. It must include ``rentals``.
    """
    return _enrich_and_label(rentals, film_counts, within=within)


def with_predictors_and_labels(rentals: DataFrame) -> DataFrame:
    """Return the cleaned rentals with all ten predictors and all eight labels."""
    return _enrich_and_label(rentals, film_and_cast_popularity)


def build_base_dataset(
    rentals: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Build the analysis table: cleaned columns, features, genre code, labels, then ``keep``."""
    genre_encoder = make_index_encoder(d.GENRE, d.GENRE_CODE)
    labelled_df = _enrich_and_label(
        rentals, _replace_text_with_key, genre_encoder, _restore_text_with_popularity
    )
    return labelled_df.select(*d.BASE_COLUMNS, *keep)
