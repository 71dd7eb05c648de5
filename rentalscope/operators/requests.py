"""Normalize JSON request bodies, forms and rentals to the same twelve prediction request fields."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalscope import domain as d
from rentalscope.functions import parsing, variants
from rentalscope.functions.numeric import finite_or_default
from rentalscope.operators.json_objects import (
    IS_OBJECT,
    with_pushdown_barrier,
    parse_objects,
    value_at,
)
from rentalscope.operators.lookup import Lookup
from rentalscope.runtime import run_concurrently

ACCEPTED, ERROR = "accepted", "error"
FILM_FOUND = "film_found"
CUSTOMER_FOUND = "customer_found"

# Maps each request field to the film or customer profile column that populates it.
FIELD_TO_PROFILE_COLUMN = {
    d.FILM_RENTALS: "veces_alquilada",
    d.CUSTOMER_RENTALS: "alquileres",
    d.REPLACEMENT_COST: "costo_reposicion",
    d.LENGTH: "duracion",
    d.PRICE: "precio_renta",
    d.GENRE_VARIETY: "variedad_generos",
    d.CAST_SIZE: "cantidad_actores",
    d.CAST_POPULARITY: "popularidad_actores",
    d.REQUEST_GENRE: "categoria",
    d.REQUEST_RATING: "clasificacion",
}


def validate(requests_df: DataFrame) -> DataFrame:
    """Parse each request body into twelve typed fields, using defaults for missing ones.

    An invalid body rejects only its own request, which gets an ``error`` and null fields. This is
    a projection, so it works in both batch and streaming. Deduplication is left to the caller.
    """

    def number_or_default(raw_value: Column, default: Column) -> Column:
        parsed = parsing.parse_number(variants.as_numeral(raw_value))
        return F.when(raw_value.isNull(), default).otherwise(parsed)

    def string_or_default(name: str) -> Column:
        raw_value = value_at(name)
        default = d.REQUEST_DEFAULTS[name]
        return F.when(raw_value.isNull(), default).otherwise(
            variants.string_value(raw_value)
        )

    # Apply one lambda to an array: ten copies of the expression would exceed JVM code size limits.
    defaults = F.lit([spec.default for spec in d.FEATURE_SPECS.values()])
    numbers = F.zip_with(
        F.array(*map(value_at, d.FEATURE_SPECS)), defaults, number_or_default
    )
    fields = {
        name: F.col("numbers")[index] for index, name in enumerate(d.FEATURE_SPECS)
    }
    error = F.coalesce(
        F.when(
            F.col(d.REQUEST_ID).isNull(),
            "The log entry is damaged or has no request_id.",
        ),
        F.when(~F.col(IS_OBJECT), "The body is not a JSON object."),
        *[
            F.when(fields[name].isNull(), f"{name} is not a finite number.")
            for name in fields
        ],
        F.when(
            variants.is_container(value_at(d.REQUEST_GENRE)),
            f"{d.REQUEST_GENRE} is not a single value.",
        ),
    )
    fields |= {
        name: string_or_default(name) for name in (d.REQUEST_GENRE, d.REQUEST_RATING)
    }
    is_accepted = F.col(ERROR).isNull()
    return (
        parse_objects(requests_df, "body", d.REQUEST_DEFAULTS)
        .withColumn("numbers", numbers)
        .withColumn(ERROR, with_pushdown_barrier(error))
        .select(
            d.REQUEST_ID,
            is_accepted.alias(ACCEPTED),
            ERROR,
            *[F.when(is_accepted, value).alias(name) for name, value in fields.items()],
        )
    )


def rentals_to_requests(rentals: DataFrame) -> DataFrame:
    """Convert rentals with computed features to requests. No defaults apply, so zeros are kept."""
    return rentals.withColumns(
        {d.REQUEST_GENRE: F.col(d.GENRE), d.REQUEST_RATING: F.col(d.RATING)}
    )


def fill_forms(forms: DataFrame, films: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich forms with their film and customer profiles, falling back to the defaults."""
    dtypes_by_key = {
        d.FILM_ID: dict(films.dtypes),
        d.CUSTOMER_ID: dict(customers.dtypes),
    }
    forms = forms.withColumns(
        {key: F.col(key).cast(dtypes[key]) for key, dtypes in dtypes_by_key.items()}
    )
    film_lookup, customer_lookup = run_concurrently(
        forms.sparkSession,
        partial(Lookup.as_asked_for, forms, films.drop("titulo"), d.FILM_ID),
        partial(
            Lookup.as_asked_for, forms, customers.drop("nombre_completo"), d.CUSTOMER_ID
        ),
    )

    def field_or_default(name: str, default: object) -> Column:
        if name in FIELD_TO_PROFILE_COLUMN:
            return F.coalesce(FIELD_TO_PROFILE_COLUMN[name], F.lit(default))
        return finite_or_default(F.col(name), default)

    return (
        forms.select(d.REQUEST_ID, d.FILM_ID, d.CUSTOMER_ID, d.REVENUE, d.RENTAL_DAYS)
        .distinct()
        .transform(film_lookup.attach, spread_by=d.REQUEST_ID)
        .transform(customer_lookup.attach, spread_by=d.REQUEST_ID)
        .select(
            d.REQUEST_ID,
            F.col("veces_alquilada").isNotNull().alias(FILM_FOUND),
            F.col("alquileres").isNotNull().alias(CUSTOMER_FOUND),
            *[
                field_or_default(name, default).alias(name)
                for name, default in d.REQUEST_DEFAULTS.items()
            ],
        )
    )
