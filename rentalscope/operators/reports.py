"""Business and data quality reports over the rental history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalscope import domain as d
from rentalscope.functions import labels
from rentalscope.operators import history
from rentalscope.operators.distributions import VALUE, VARIABLE
from rentalscope.operators.history import RENTALS, count_rentals
from rentalscope.operators.lookup import Lookup
from rentalscope.operators.ordering import (
    WEIGHT_BEFORE,
    WEIGHT_TOTAL,
    with_running_total,
)
from rentalscope.runtime import checkpoint

PERIOD_FORMATS = {
    "day": "yyyy-MM-dd",
    "month": "yyyy-MM",
    "year": "yyyy",
    "all": "'all'",
}
MONTHS = range(1, 13)


def compute_daily_revenue(rentals: DataFrame, *keys: str) -> DataFrame:
    """Aggregate rental count and revenue by day and ``keys``. Also supports streaming input."""
    return rentals.groupBy(F.col(d.RENTED_AT).cast("date").alias("day"), *keys).agg(
        F.count("*").alias(RENTALS), F.sum(d.REVENUE).alias("revenue")
    )


def compute_revenue_by_period(rentals: DataFrame) -> DataFrame:
    """Roll up daily rental counts and revenue to day, month, year and overall totals."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.date_format("day", pattern).alias("period")
        )
        for grain, pattern in PERIOD_FORMATS.items()
    ]
    return (
        compute_daily_revenue(rentals)
        .select(F.inline(F.array(*periods)), RENTALS, "revenue")
        .groupBy("grain", "period")
        .agg(F.sum(RENTALS).alias(RENTALS), F.sum("revenue").alias("revenue"))
    )


def compute_genre_profitability(labelled_df: DataFrame) -> DataFrame:
    """Compute each genre's revenue and the part from high-revenue rentals by customers who prefer it.

    ``labelled_df`` needs only the high-revenue label. Preferences are derived from aggregates per
    customer and genre, which avoids joining rentals to customers.
    """
    is_high_revenue = F.col(d.HIGH_REVENUE)
    is_preferred = labels.prefers_genre(
        F.col(history.GENRE_RENTALS), F.col(history.CUSTOMER_MEAN)
    )
    customer_genre_df = history.count_customer_genre_rentals(
        labelled_df,
        F.sum(d.REVENUE).alias("revenue"),
        F.sum(is_high_revenue).alias("high_rentals"),
        F.sum(is_high_revenue * F.col(d.REVENUE)).alias("high_revenue"),
    )
    genres_df = checkpoint(
        customer_genre_df.groupBy(d.GENRE).agg(
            F.sum(history.GENRE_RENTALS).alias(RENTALS),
            F.sum("revenue").alias("revenue"),
            F.sum("high_rentals").alias("high_rentals"),
            F.sum(is_preferred * F.col("high_rentals")).alias("high_preferred_rentals"),
            F.sum(is_preferred * F.col("high_revenue")).alias("high_preferred_revenue"),
        )
    )
    revenue_share = F.try_divide(
        F.col("revenue"), genres_df.agg(F.sum("revenue")).scalar()
    )
    return genres_df.select(
        *genres_df.columns[:3],
        revenue_share.alias("revenue_share"),
        *genres_df.columns[3:]
    )


def rank_customers_by_revenue(labelled_df: DataFrame) -> DataFrame:
    """Rank all customers by descending revenue, rounded to cents. Ties share a rank."""
    customers_df = checkpoint(
        labelled_df.groupBy(d.CUSTOMER).agg(
            F.count("*").alias(RENTALS),
            F.sum(d.HIGH_REVENUE).alias("high_rentals"),
            labels.loyalty(F.count("*")).alias(d.LOYALTY),
            F.round(F.sum(d.REVENUE), 2).alias("revenue"),
        )
    )
    revenue_counts_df = count_rentals(customers_df, "revenue", name="customers")
    ranks_df = with_running_total(
        revenue_counts_df, [F.desc("revenue")], F.col("customers")
    )
    ranks_df = ranks_df.withColumn("place", F.col(WEIGHT_BEFORE) + 1)
    lookup = Lookup(ranks_df, ["revenue"], ["place"], weight="customers")
    ranked_df = lookup.attach(customers_df, spread_by=d.CUSTOMER)
    return ranked_df.select(*customers_df.columns, "place")


def compute_genre_seasonality(rentals: DataFrame) -> DataFrame:
    """Compute each genre's rental count, seasonal index and weekend share for all twelve months.

    The seasonal index is relative to the genre's monthly mean. Exclude rentals with an imputed
    date, or the default date will show up as a January peak.
    """
    rented_at = F.col(d.RENTED_AT)
    month = F.col("month")
    monthly_df = rentals.groupBy(d.GENRE, F.month(rented_at).alias("month")).agg(
        F.count("*").alias(RENTALS),
        F.sum(labels.label_weekend(rented_at)).alias("weekend"),
    )
    # Each genre's map has at most twelve entries.
    stats_by_month = F.map_from_entries(
        F.collect_list(F.struct(month, F.struct(RENTALS, "weekend")))
    )
    month_stats = F.try_element_at("figures", month)
    month_rentals = F.coalesce(month_stats[RENTALS], F.lit(0))
    return (
        monthly_df.filter(month.isNotNull())
        .groupBy(d.GENRE)
        .agg(F.sum(RENTALS).alias("in_year"), stats_by_month.alias("figures"))
        .withColumn("month", F.explode(F.lit(list(MONTHS))))
        .select(
            d.GENRE,
            month,
            month_rentals.alias(RENTALS),
            (len(MONTHS) * month_rentals / F.col("in_year")).alias("seasonal_index"),
            (month_stats["weekend"] / month_stats[RENTALS]).alias("weekend_share"),
        )
    )


def compute_balanced_tier_edges(rentals: DataFrame) -> DataFrame:
    """Compute loyalty and popularity bin edges that split rentals into three near-equal classes.

    A customer with k rentals contributes the value k to k rows, so the row-level distribution can
    be derived from per-customer counts without a join. The same applies to films.
    """

    def compute_distribution(key: str, variable: str) -> DataFrame:
        counts_df = count_rentals(rentals, key, name=VALUE)
        histogram_df = counts_df.groupBy(VALUE).agg(F.sum(VALUE).alias(RENTALS))
        return histogram_df.withColumn(VARIABLE, F.lit(variable))

    distributions_df = compute_distribution(d.CUSTOMER, d.CUSTOMER_RENTALS).unionByName(
        compute_distribution(d.FILM, d.FILM_RENTALS)
    )
    # A value is at or below an edge iff the total weight of smaller values is below that tertile.
    is_low, is_low_or_mid = (
        3 * F.col(WEIGHT_BEFORE) < tertile * F.col(WEIGHT_TOTAL) for tertile in (1, 2)
    )

    def sum_rentals_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(RENTALS)).otherwise(0))

    return (
        with_running_total(distributions_df, [VALUE], F.col(RENTALS), [VARIABLE])
        .groupBy(VARIABLE)
        .agg(
            F.max(F.when(is_low, F.col(VALUE))).alias("low_edge"),
            F.max(F.when(is_low_or_mid, F.col(VALUE))).alias("high_edge"),
            sum_rentals_if(is_low).alias("rentals_low"),
            sum_rentals_if(is_low_or_mid & ~is_low).alias("rentals_mid"),
            sum_rentals_if(~is_low_or_mid).alias("rentals_high"),
        )
    )


def find_name_collisions(flat_df: DataFrame) -> DataFrame:
    """Find customer names and film titles that map to multiple ids in a raw flat export.

    Training features merge these entities, while serving profiles keep them separate.
    """

    def find_collisions(entity: str, name_col: str, id_col: str) -> DataFrame:
        named_df = flat_df.filter(F.col(name_col).isNotNull())
        rentals_with_id = F.when(F.col(id_col).isNotNull(), F.col(RENTALS))
        return (
            count_rentals(named_df, name_col, id_col)
            .groupBy(F.lit(entity).alias("entity"), F.col(name_col).alias("name"))
            .agg(
                F.count(id_col).alias("ids"),
                F.sum(RENTALS).alias(RENTALS),
                F.max(rentals_with_id).alias("largest_id_rentals"),
            )
            .filter(F.col("ids") > 1)
        )

    customer_collisions_df = find_collisions(
        "cliente", "cliente_nombre_completo", d.CUSTOMER_ID
    )
    return customer_collisions_df.unionByName(
        find_collisions("pelicula", d.TITLE, d.FILM_ID)
    )


def find_duplicate_rentals(rentals: DataFrame) -> DataFrame:
    """Find cleaned rentals recorded under multiple ids, and the revenue the duplicates add."""
    dedup_cols = [name for name in d.CLEAN_COLUMNS if name != d.RENTAL_ID]
    entry_count = F.col("entries")
    return (
        rentals.groupBy(*dedup_cols)
        .agg(
            F.min(d.RENTAL_ID).alias("first_rental_id"),
            F.max(d.RENTAL_ID).alias("last_rental_id"),
            F.count("*").alias("entries"),
        )
        .filter(entry_count > 1)
        .select(
            "first_rental_id",
            "last_rental_id",
            d.CUSTOMER,
            d.FILM,
            d.RENTED_AT,
            entry_count,
            ((entry_count - 1) * F.col(d.REVENUE)).alias("repeated_revenue"),
        )
    )
