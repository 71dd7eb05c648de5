"""Build film and customer serving profiles, keyed by id, from nested rental records.

Film profiles are finalized from partial aggregates (tallies). Aggregates of disjoint sets of
rentals can be merged, so a streaming job can update them incrementally and share its finalization
code with the batch job.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalscope import domain as d
from rentalscope.functions import parsing
from rentalscope.functions.numeric import finite_or_default
from rentalscope.operators.cleaning import (
    NAME_LIST,
    NUMBER,
    TEXT,
    FieldSpec,
    unify_documents,
)
from rentalscope.operators.history import (
    ACTOR,
    APPEARANCES,
    RENTALS,
    count_actor_appearances,
)
from rentalscope.operators.lookup import Lookup
from rentalscope.runtime import checkpoint

FILM_PROFILE_SCHEMA = """id_pelicula bigint, titulo string, duracion bigint, clasificacion string,
    precio_renta double, costo_reposicion double, cantidad_actores bigint, categoria string,
    popularidad_actores double, veces_alquilada bigint"""
CUSTOMER_PROFILE_SCHEMA = "id_cliente bigint, nombre_completo string, alquileres bigint, variedad_generos bigint"

# Struct column holding the film attributes from the row with the lowest rental id.
FIRST_SEEN = "first"

# Film fields that profiles read from a raw document.
_FILM_FIELD_KINDS = {
    **dict.fromkeys(["titulo", "clasificacion"], TEXT),
    **dict.fromkeys(
        ["duracion", "precio_renta", "costo_reposicion", "cantidad_actores"], NUMBER
    ),
    "actores": NAME_LIST._replace(parse=partial(parsing.parse_cast, given_names=False)),
}


def parse_nested_rentals(raw_df: DataFrame) -> DataFrame:
    """Parse the valid raw documents into deduplicated, nested rental records.

    Only the pelicula, categoria and cliente objects are read. Ids become strings, numbers keep
    their fractional part, and missing or invalid values become null.
    """
    paths = {
        f"pelicula.{name}": kind
        for name, kind in {d.FILM_ID: TEXT, **_FILM_FIELD_KINDS}.items()
    }
    paths |= {f"cliente.{d.CUSTOMER_ID}": TEXT, "cliente.nombre_completo": TEXT}
    paths |= {"categoria.nombre": TEXT}
    fields = {
        p.split(".")[1]: FieldSpec(kind, (p,), default=None)
        for p, kind in paths.items()
    }
    actor_structs = F.transform(
        "actores", lambda name: F.struct(name.alias("nombre_actor"))
    )
    return (
        unify_documents(raw_df, fields).withColumn("actores", actor_structs)
    ).select(
        d.RENTAL_ID,
        d.CUSTOMER_ID,
        d.FILM_ID,
        F.struct("nombre_completo").alias("cliente"),
        F.struct(*_FILM_FIELD_KINDS).alias("pelicula"),
        F.struct("nombre").alias("categoria"),
    )


def _film_attributes(nested_df: DataFrame) -> Column:
    """Return a struct of a rental's film attributes, filling nulls with the request defaults."""
    defaults = d.REQUEST_DEFAULTS
    dtypes = dict(nested_df.select("pelicula.*").dtypes)

    def text_field(name: str, default: str) -> Column:
        return F.coalesce(f"pelicula.{name}", F.lit(default)).alias(name)

    def numeric_field(name: str, default: float) -> Column:
        data_type = "double" if dtypes[name] == "double" else "bigint"
        return (
            finite_or_default(F.col(f"pelicula.{name}"), default)
            .cast(data_type)
            .alias(name)
        )

    return F.struct(
        text_field("titulo", ""),
        numeric_field("duracion", defaults[d.LENGTH]),
        text_field("clasificacion", defaults[d.REQUEST_RATING]),
        numeric_field("precio_renta", defaults[d.PRICE]),
        numeric_field("costo_reposicion", defaults[d.REPLACEMENT_COST]),
        numeric_field("cantidad_actores", defaults[d.CAST_SIZE]),
        F.coalesce("categoria.nombre", F.lit(defaults[d.REQUEST_GENRE])).alias(
            "categoria"
        ),
        F.col("pelicula.actores.nombre_actor").alias("actores"),
    )


def merge_film_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per film."""
    return tallies.groupBy(d.FILM_ID).agg(
        F.sum(RENTALS).alias(RENTALS),
        F.min(d.RENTAL_ID).alias(d.RENTAL_ID),
        F.min_by(FIRST_SEEN, d.RENTAL_ID).alias(FIRST_SEEN),
    )


def merge_actor_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per actor."""
    return tallies.groupBy(ACTOR).agg(F.sum(APPEARANCES).alias(APPEARANCES))


def aggregate_films(nested_df: DataFrame) -> DataFrame:
    """Compute the rental count and first-seen attributes and cast for each film id."""
    columns = (
        d.FILM_ID,
        F.lit(1).alias(RENTALS),
        d.RENTAL_ID,
        _film_attributes(nested_df).alias(FIRST_SEEN),
    )
    return merge_film_tallies(
        nested_df.filter(F.col(d.FILM_ID).isNotNull()).select(*columns)
    )


def aggregate_actors(nested_df: DataFrame) -> DataFrame:
    """Count appearances per actor across all rentals, including those without a film id."""
    return count_actor_appearances(nested_df, "pelicula.actores.nombre_actor")


def explode_film_cast(films_df: DataFrame) -> DataFrame:
    """Explode film aggregates into one row per cast member, dropping null and empty names."""
    credits_df = films_df.select(
        d.FILM_ID, F.explode(f"{FIRST_SEEN}.actores").alias(ACTOR)
    )
    return credits_df.filter(F.col(ACTOR) != "")


def finalize_film_profiles(
    films_df: DataFrame, actors_df: DataFrame, checkpoint_location: str | None = None
) -> DataFrame:
    """Build profiles from film and actor aggregates.

    ``films_df`` is read three times, so it should already be materialized.
    """
    credits_df = explode_film_cast(films_df)
    popularity_df = (
        Lookup.as_asked_for(credits_df, actors_df, ACTOR, checkpoint_location)
        .attach(credits_df, spread_by=d.FILM_ID)
        .groupBy(d.FILM_ID)
        .agg(F.bround(F.sum(APPEARANCES) / F.count("*"), 2).alias("popularity"))
    )
    return (
        films_df.join(popularity_df, d.FILM_ID, "left")
        .select(
            d.FILM_ID,
            f"{FIRST_SEEN}.*",
            F.coalesce("popularity", F.lit(0.0)).alias("popularidad_actores"),
            F.col(RENTALS).alias("veces_alquilada"),
        )
        .drop("actores")
    )


def build_film_profiles(nested_df: DataFrame) -> DataFrame:
    """Build one profile per film id: first-seen attributes, rental count and cast popularity."""
    return finalize_film_profiles(
        checkpoint(aggregate_films(nested_df)), aggregate_actors(nested_df)
    )


def build_customer_profiles(nested_df: DataFrame) -> DataFrame:
    """Build one profile per customer id: first-seen name, rental count and distinct genre count.

    If the first-seen name is null or empty, it falls back to one based on the id. This is a single
    aggregation, so it also supports streaming. Only each customer's distinct genres are collected.
    """
    first_seen_name = F.min_by("cliente.nombre_completo", d.RENTAL_ID)
    fallback_name = F.concat(F.lit("Cliente "), F.col(d.CUSTOMER_ID).cast("string"))
    genres = F.collect_set(F.coalesce("categoria.nombre", F.lit("")))
    return (
        nested_df.filter(F.col(d.CUSTOMER_ID).isNotNull()).groupBy(d.CUSTOMER_ID)
    ).agg(
        F.when(first_seen_name != "", first_seen_name)
        .otherwise(fallback_name)
        .alias("nombre_completo"),
        F.count("*").alias("alquileres"),
        F.size(genres).cast("bigint").alias("variedad_generos"),
    )
