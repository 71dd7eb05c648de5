"""Normalize raw documents and typed exports to the clean rental schema."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalscope import domain as d
from rentalscope.functions import parsing, variants
from rentalscope.functions.numeric import finite_or_default
from rentalscope.operators.json_objects import IS_OBJECT, parse_objects, value_at

READABLE = "readable"


class FieldType(NamedTuple):
    """Rules for converting a variant to a typed value.

    The variant is unwrapped from any of the ``wrappers`` and extracted with ``read``. ``parse``
    then returns the typed value, or null for invalid input.
    """

    data_type: str
    read: Callable[[Column], Column]
    parse: Callable[[Column], Column]
    wrappers: tuple[str, ...] = variants.WRAPPER_KEYS


class FieldSpec(NamedTuple):
    """The type, source document paths and default value of a clean column.

    The first path present is used even if its value is invalid, because later paths belong to
    other layouts and are not corrections. ``default`` replaces missing values, and also invalid
    ones unless ``junk_is_null`` is set.
    """

    kind: FieldType
    paths: tuple[str, ...]
    default: object = 0
    junk_is_null: bool = False


def _identity(value: Column) -> Column:
    return value


TEXT = FieldType("string", variants.as_text, _identity)
MONEY = FieldType("double", variants.as_numeral, parsing.parse_money)
NUMBER = FieldType("double", variants.as_numeral, parsing.parse_number)
BIGINT = FieldType("bigint", variants.as_numeral, parsing.parse_whole_number)
TIMESTAMP_NTZ = FieldType(
    "timestamp_ntz", variants.as_text, parsing.parse_wall_time, wrappers=("$date",)
)
NAME_LIST = FieldType("array<string>", _identity, parsing.parse_cast, wrappers=())

# Document paths in order of precedence: flat layout, nested layout, wrapped layout.
FULL_NAME_PATHS = (
    "cliente_nombre_completo",
    "cliente.nombre_completo",
    "dimensiones.cliente.nombre_completo",
)
GIVEN_NAME_PATHS = ("cliente.nombre", "dimensiones.cliente.nombre")
CUSTOMER_ID_PATHS = (
    "id_cliente",
    "cliente.id_cliente",
    "dimensiones.cliente.id_cliente",
)
TITLE_PATHS = ("pelicula_titulo", "pelicula.titulo", "dimensiones.pelicula.titulo")
FILM_ID_PATHS = (
    "id_pelicula",
    "pelicula.id_pelicula",
    "dimensiones.pelicula.id_pelicula",
)
GENRE_PATHS = ("categoria_nombre", "categoria.nombre", "dimensiones.categoria.nombre")

RENTAL_FIELDS = {
    d.CUSTOMER: FieldSpec(
        TEXT, FULL_NAME_PATHS + GIVEN_NAME_PATHS + CUSTOMER_ID_PATHS, d.UNKNOWN
    ),
    d.FILM: FieldSpec(TEXT, TITLE_PATHS + FILM_ID_PATHS, d.UNKNOWN),
    d.TITLE: FieldSpec(TEXT, TITLE_PATHS, d.UNKNOWN),
    d.GENRE: FieldSpec(TEXT, GENRE_PATHS, d.DEFAULT_GENRE),
    d.REVENUE: FieldSpec(MONEY, (d.REVENUE,)),
    d.RENTED_AT: FieldSpec(
        TIMESTAMP_NTZ,
        (d.RENTED_AT, "tiempo.fecha"),
        d.DEFAULT_RENTED_AT,
        junk_is_null=True,
    ),
    d.LENGTH: FieldSpec(NUMBER, (d.LENGTH, "pelicula.duracion")),
    d.PRICE: FieldSpec(NUMBER, (d.PRICE, "pelicula.precio_renta")),
    d.RATING: FieldSpec(TEXT, (d.RATING, "pelicula.clasificacion"), d.DEFAULT_RATING),
    d.RENTAL_DAYS: FieldSpec(BIGINT, (d.RENTAL_DAYS,)),
    d.REPLACEMENT_COST: FieldSpec(
        NUMBER, (d.REPLACEMENT_COST, "pelicula.costo_reposicion")
    ),
    d.CAST: FieldSpec(NAME_LIST, (d.CAST, "pelicula.actores"), default=[]),
    d.CAST_SIZE: FieldSpec(NUMBER, (d.CAST_SIZE, "pelicula.cantidad_actores")),
}


def _extract_raw_values(
    raw_df: DataFrame, fields: Mapping[str, FieldSpec]
) -> DataFrame:
    """Add ``READABLE`` and each field's unparsed value from its first present path, or null.

    Each step is a separate projection, so the next can reference a value several times without
    recomputing it. A corrupt export line has no id and is marked as unreadable.
    """
    paths = dict.fromkeys(path for field in fields.values() for path in field.paths)
    coalesced = {
        n: variants.coalesce_variants([*map(value_at, f.paths)])
        for n, f in fields.items()
    }
    field_types = {name: field.kind for name, field in fields.items()}
    return (
        parse_objects(raw_df, "doc", paths, extended=True)
        .withColumns(
            {READABLE: F.col(IS_OBJECT) & F.col(d.RENTAL_ID).isNotNull(), **coalesced}
        )
        .withColumns(
            {n: variants.unwrap(F.col(n), t.wrappers) for n, t in field_types.items()}
        )
        .withColumns(
            {
                name: field_type.read(F.col(name))
                for name, field_type in field_types.items()
            }
        )
    )


def _build_clean_columns(fields: Mapping[str, FieldSpec]) -> list[Column]:
    """Build a typed column for each field from the output of ``_extract_raw_values``."""

    def parse_with_default(raw_value: Column, field: FieldSpec) -> Column:
        default = F.lit(field.default).cast(field.kind.data_type)
        if field.junk_is_null:
            return F.when(raw_value.isNull(), default).otherwise(
                field.kind.parse(raw_value)
            )
        return F.coalesce(field.kind.parse(raw_value), default)

    return [
        parse_with_default(F.col(name), field).alias(name)
        for name, field in fields.items()
    ]


def read_fields(raw_df: DataFrame, fields: Mapping[str, FieldSpec]) -> DataFrame:
    """Return the id and cleaned ``fields`` of every readable row, without deduplicating."""
    return (
        _extract_raw_values(raw_df, fields)
        .filter(READABLE)
        .select(d.RENTAL_ID, *_build_clean_columns(fields))
    )


def unify_documents(
    raw_df: DataFrame, fields: Mapping[str, FieldSpec] = RENTAL_FIELDS
) -> DataFrame:
    """Normalize readable documents of any layout to the clean schema and drop duplicate rows.

    Deduplication runs after cleaning, so the shuffle moves typed columns instead of JSON text.
    """
    return read_fields(raw_df, fields).distinct()


def clean_or_reject_documents(
    raw_df: DataFrame, fields: Mapping[str, FieldSpec] = RENTAL_FIELDS
) -> DataFrame:
    """Clean every row of a batch or stream, retaining ``doc`` for rows that are not ``READABLE``."""
    rejected_doc = F.when(~F.col(READABLE), F.col("doc")).alias("doc")
    clean_columns = _build_clean_columns(fields)
    return _extract_raw_values(raw_df, fields).select(
        d.RENTAL_ID, *clean_columns, rejected_doc, READABLE
    )


def audit_field_sources(
    raw_df: DataFrame, fields: Mapping[str, FieldSpec] = RENTAL_FIELDS
) -> DataFrame:
    """Count documents and invalid values per field and resolved source path."""

    def build_audit_struct(name: str, field: FieldSpec) -> Column:
        origins = [
            F.when(variants.is_present(value_at(path)), path) for path in field.paths
        ]
        return F.struct(
            F.lit(name).alias("field"),
            F.coalesce(*origins, F.lit("default")).alias("origin"),
            (F.col(name).isNotNull() & field.kind.parse(F.col(name)).isNull()).alias(
                "junk"
            ),
        )

    return (
        _extract_raw_values(raw_df, fields)
        .filter(READABLE)
        .select(
            d.RENTAL_ID,
            *[
                build_audit_struct(name, field).alias(name)
                for name, field in fields.items()
            ]
        )
        .distinct()
        .select(F.inline(F.array(*fields)))
        .groupBy("field", "origin")
        .agg(F.count("*").alias("documents"), F.count_if("junk").alias("discarded"))
    )


def clean_typed(flat_df: DataFrame) -> DataFrame:
    """Clean a typed flat export: resolve keys, fill missing values and sort the cast names."""

    def coalesce_as_string(default: str, *candidates: str) -> Column:
        return F.coalesce(
            *[F.col(name).cast("string") for name in candidates], F.lit(default)
        )

    measures = (d.REVENUE, d.LENGTH, d.PRICE, d.REPLACEMENT_COST, d.CAST_SIZE)
    clean_columns = {
        d.CUSTOMER: coalesce_as_string(
            d.UNKNOWN, "cliente_nombre_completo", d.CUSTOMER_ID
        ),
        d.FILM: coalesce_as_string(d.UNKNOWN, d.TITLE, d.FILM_ID),
        d.TITLE: coalesce_as_string(d.UNKNOWN, d.TITLE),
        d.GENRE: coalesce_as_string(d.DEFAULT_GENRE, d.GENRE),
        d.RATING: coalesce_as_string(d.DEFAULT_RATING, d.RATING),
        d.RENTED_AT: F.coalesce(
            d.RENTED_AT, F.lit(d.DEFAULT_RENTED_AT).cast("timestamp_ntz")
        ),
        d.RENTAL_DAYS: F.coalesce(F.col(d.RENTAL_DAYS).try_cast("bigint"), F.lit(0)),
        d.CAST: parsing.sort_names(F.coalesce(d.CAST, F.array())),
        **{name: finite_or_default(F.col(name), 0) for name in measures},
    }
    return flat_df.withColumns(clean_columns).select(*d.CLEAN_COLUMNS)


def clean_nested(nested_df: DataFrame) -> DataFrame:
    """Flatten a typed export with subdocuments and convert it to the clean schema."""

    def get_actor_name(actor: Column) -> Column:
        return F.when(actor["nombre_actor"] != "", actor["nombre_actor"]).otherwise(
            actor["nombre"]
        )

    flat_columns = {
        "cliente_nombre_completo": F.coalesce(
            "cliente.nombre_completo", "cliente.nombre"
        ),
        d.TITLE: F.col("pelicula.titulo"),
        d.GENRE: F.col("categoria.nombre"),
        d.RENTED_AT: F.col("tiempo.fecha"),
        d.LENGTH: F.col("pelicula.duracion"),
        d.PRICE: F.col("pelicula.precio_renta"),
        d.RATING: F.col("pelicula.clasificacion"),
        d.REPLACEMENT_COST: F.col("pelicula.costo_reposicion"),
        d.CAST: F.transform("pelicula.actores", get_actor_name),
        d.CAST_SIZE: F.col("pelicula.cantidad_actores"),
    }
    return clean_typed(nested_df.withColumns(flat_columns))
