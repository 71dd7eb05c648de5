"""Rental domain constants: column names, defaults, thresholds and class names.

Column names and class labels are in Spanish to match the source systems and downstream
consumers.
"""

from typing import NamedTuple

RENTAL_ID = "rental_id"
REQUEST_ID = "request_id"
CUSTOMER_ID = "id_cliente"
FILM_ID = "id_pelicula"

CUSTOMER = "cliente_ref"
FILM = "pelicula_ref"
TITLE = "pelicula_titulo"
GENRE = "categoria_nombre"
REVENUE = "ingreso"
RENTED_AT = "tiempo_fecha"
LENGTH = "pelicula_duracion"
PRICE = "pelicula_precio_renta"
RATING = "pelicula_clasificacion"
RENTAL_DAYS = "duracion_alquiler"
REPLACEMENT_COST = "pelicula_costo_reposicion"
CAST = "pelicula_actores"
CAST_SIZE = "pelicula_cantidad_actores"

FILM_RENTALS = "veces_alquilada_pelicula"
CUSTOMER_RENTALS = "alquileres_por_cliente"
GENRE_VARIETY = "variedad_generos_cliente"
CAST_POPULARITY = "pelicula_popularidad_actores"
GENRE_CODE = "id_genero"

HIGH_REVENUE = "es_ingreso_alto"
WEEKEND = "renta_fin_de_semana"
PREFERS_GENRE = "cliente_prefiere_genero"
LONG_RENTAL = "renta_larga"
PRICE_BAND = "rango_precio_renta"
AUDIENCE = "grupo_edad_pelicula"
LOYALTY = "nivel_fidelidad_cliente"
FILM_POPULARITY = "popularidad_pelicula"

REQUEST_GENRE = "genero"
REQUEST_RATING = "clasificacion"

# Fill values for missing data during cleaning.
UNKNOWN = "None"
DEFAULT_GENRE = "Sin categoria"
DEFAULT_RATING = "G"
DEFAULT_RENTED_AT = "2005-01-01 00:00:00"

# Labeling rules. Bins are right-closed: a value on an edge falls in the lower bin.
HIGH_REVENUE_QUANTILE = 0.75
PRICE_BIN_EDGES = (1.0, 3.0)
LOYALTY_BIN_EDGES = (20, 30)
POPULARITY_BIN_EDGES = (12, 22)
AUDIENCE_BY_RATING = {"G": 0, "PG": 0, "PG-13": 1, "R": 2, "NC-17": 2}

SEED = 42
SAMPLE_SIZE = 5000

CLEAN_COLUMNS = (
    RENTAL_ID,
    CUSTOMER,
    FILM,
    TITLE,
    GENRE,
    REVENUE,
    RENTED_AT,
    LENGTH,
    PRICE,
    RATING,
    RENTAL_DAYS,
    REPLACEMENT_COST,
    CAST,
    CAST_SIZE,
)

ZSCORE = "zscore"
MINMAX = "minmax"


class FeatureSpec(NamedTuple):
    """A feature's scaling method, business bounds and default for requests that omit it."""

    scaling: str
    low: float
    high: float
    default: float


FEATURE_SPECS = {
    REVENUE: FeatureSpec(ZSCORE, 1.0, 15.0, default=4.99),
    FILM_RENTALS: FeatureSpec(ZSCORE, 4.0, 34.0, default=15.0),
    CUSTOMER_RENTALS: FeatureSpec(ZSCORE, 12.0, 42.0, default=25.0),
    RENTAL_DAYS: FeatureSpec(ZSCORE, 1.0, 10.0, default=5.0),
    REPLACEMENT_COST: FeatureSpec(ZSCORE, 9.99, 29.99, default=19.99),
    LENGTH: FeatureSpec(MINMAX, 46.0, 185.0, default=120.0),
    PRICE: FeatureSpec(MINMAX, 0.99, 4.99, default=2.99),
    GENRE_VARIETY: FeatureSpec(MINMAX, 1.0, 16.0, default=8.0),
    CAST_SIZE: FeatureSpec(MINMAX, 1.0, 15.0, default=5.0),
    CAST_POPULARITY: FeatureSpec(MINMAX, 4.0, 342.0, default=120.0),
}

# Default values for the twelve fields of a prediction request.
REQUEST_DEFAULTS = {
    **{name: spec.default for name, spec in FEATURE_SPECS.items()},
    REQUEST_GENRE: "Comedia",
    REQUEST_RATING: "PG",
}

# Short class names used in statistics, ordered by class index.
CLASS_NAMES = {
    HIGH_REVENUE: ("Normal", "Alto"),
    WEEKEND: ("Laborable", "Fin de Semana"),
    PREFERS_GENRE: ("Baja Afinidad", "Alta Afinidad"),
    LONG_RENTAL: ("Corto", "Largo"),
    PRICE_BAND: ("Económico", "Estándar", "Premium"),
    AUDIENCE: ("Infantil", "Adolescentes", "Adultos"),
    LOYALTY: ("Bronce", "Plata", "Oro"),
    FILM_POPULARITY: ("Baja", "Media", "Alta"),
}

# Display labels returned in prediction responses, ordered by class index.
PREDICTION_TEXTS = {
    HIGH_REVENUE: ("NO (Ingreso Normal)", "SÍ (Ingreso Alto)"),
    WEEKEND: ("NO (Entre Semana)", "SÍ (Fin de Semana)"),
    PREFERS_GENRE: ("NO (Baja Afinidad)", "SÍ (Alta Afinidad)"),
    LONG_RENTAL: ("NO (Normal/Corta)", "SÍ (Larga duración)"),
    PRICE_BAND: (
        "Económico (<= $1.00)",
        "Estándar ($1.00 - $3.00)",
        "Premium (> $3.00)",
    ),
    AUDIENCE: (
        "Infantil/Familiar (G, PG)",
        "Adolescentes (PG-13)",
        "Adultos (R, NC-17)",
    ),
    LOYALTY: ("Bronce (<= 20 rentas)", "Plata (21 - 30 rentas)", "Oro (> 30 rentas)"),
    FILM_POPULARITY: (
        "Baja popularidad (<= 12 rentas)",
        "Media popularidad (13-22 rentas)",
        "Alta popularidad (> 22 rentas)",
    ),
}

LABELS = tuple(CLASS_NAMES)
CLASS_COUNTS = {label: len(names) for label, names in CLASS_NAMES.items()}
BINARY_LABELS = tuple(label for label in LABELS if CLASS_COUNTS[label] == 2)
MULTICLASS_LABELS = tuple(label for label in LABELS if CLASS_COUNTS[label] > 2)
LABEL_CLASSES = tuple(
    (label, k) for label in LABELS for k in range(CLASS_COUNTS[label])
)

BASE_COLUMNS = (
    RENTAL_ID,
    CUSTOMER,
    FILM,
    TITLE,
    GENRE,
    REVENUE,
    RENTED_AT,
    LENGTH,
    PRICE,
    RATING,
    FILM_RENTALS,
    CUSTOMER_RENTALS,
    GENRE_VARIETY,
    GENRE_CODE,
    RENTAL_DAYS,
    REPLACEMENT_COST,
    CAST,
    CAST_SIZE,
    CAST_POPULARITY,
    *LABELS,
)

# The (x, y) feature pairs used in each label's scatter plots.
SCATTER_PAIRS = {
    HIGH_REVENUE: ((PRICE, REVENUE), (LENGTH, REVENUE), (REPLACEMENT_COST, REVENUE)),
    WEEKEND: ((FILM_RENTALS, REVENUE), (CUSTOMER_RENTALS, REVENUE), (PRICE, REVENUE)),
    PREFERS_GENRE: (
        (CUSTOMER_RENTALS, GENRE_VARIETY),
        (PRICE, GENRE_VARIETY),
        (REVENUE, GENRE_VARIETY),
    ),
    LONG_RENTAL: (
        (LENGTH, RENTAL_DAYS),
        (PRICE, RENTAL_DAYS),
        (REPLACEMENT_COST, RENTAL_DAYS),
    ),
    PRICE_BAND: ((PRICE, REVENUE), (LENGTH, REVENUE), (REPLACEMENT_COST, REVENUE)),
    AUDIENCE: (
        (LENGTH, REPLACEMENT_COST),
        (PRICE, REPLACEMENT_COST),
        (REVENUE, REPLACEMENT_COST),
    ),
    LOYALTY: (
        (CUSTOMER_RENTALS, GENRE_VARIETY),
        (CUSTOMER_RENTALS, REVENUE),
        (CUSTOMER_RENTALS, REPLACEMENT_COST),
    ),
    FILM_POPULARITY: (
        (FILM_RENTALS, PRICE),
        (FILM_RENTALS, REVENUE),
        (FILM_RENTALS, LENGTH),
    ),
}
