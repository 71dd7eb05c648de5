"""DuckDB SQL equivalents of the scaling and encoding queries."""

from rentalscope.queries.cleaning_sql import CLEAN_TYPED_RENTALS
from rentalscope.queries.features_sql import BASE_DATASET, LABEL_LIST

ZSCORE_LIST = (
    "ingreso, veces_alquilada_pelicula, alquileres_por_cliente, duracion_alquiler, "
    "pelicula_costo_reposicion"
)
MINMAX_LIST = (
    "pelicula_duracion, pelicula_precio_renta, variedad_generos_cliente, "
    "pelicula_cantidad_actores, pelicula_popularidad_actores"
)
PREDICTOR_LIST = f"{ZSCORE_LIST}, {MINMAX_LIST}"

_ZSCORES = ", ".join(
    f"coalesce(({x} - avg({x}) OVER ()) / nullif(stddev_pop({x}) OVER (), 0), 0) AS {x}"
    for x in ZSCORE_LIST.split(", ")
)
_MINMAXES = ", ".join(
    f"coalesce(({x} - min({x}) OVER ()) / nullif(max({x}) OVER () - min({x}) OVER (), 0), 0) AS {x}"
    for x in MINMAX_LIST.split(", ")
)

ZSCORE_SCALE = f"SELECT rental_id, {_ZSCORES} FROM ({BASE_DATASET})"

MINMAX_SCALE = f"SELECT rental_id, {_MINMAXES} FROM ({BASE_DATASET})"

SCALE_FROM_BOUNDS = f"""
SELECT rental_id, (ingreso - 8) / 7 AS ingreso,
    (veces_alquilada_pelicula - 19) / 15 AS veces_alquilada_pelicula,
    (alquileres_por_cliente - 27) / 15 AS alquileres_por_cliente,
    (duracion_alquiler - 5.5) / 4.5 AS duracion_alquiler,
    (pelicula_costo_reposicion - 19.99) / 10 AS pelicula_costo_reposicion,
    (pelicula_duracion - 46) / 139 AS pelicula_duracion,
    (pelicula_precio_renta - 0.99) / 4 AS pelicula_precio_renta,
    (variedad_generos_cliente - 1) / 15 AS variedad_generos_cliente,
    (pelicula_cantidad_actores - 1) / 14 AS pelicula_cantidad_actores,
    (pelicula_popularidad_actores - 4) / 338 AS pelicula_popularidad_actores
FROM ({BASE_DATASET})
"""

SAVE_PRODUCTION_SCALERS = f"""
WITH base AS ({BASE_DATASET})
SELECT variable, 'zscore' AS kind, avg(value) AS center,
    coalesce(nullif(stddev_pop(value), 0), 1) AS spread, 'data' AS origin
FROM (UNPIVOT base ON {ZSCORE_LIST} INTO NAME variable VALUE value) GROUP BY variable
UNION ALL
SELECT variable, 'minmax', min(value), coalesce(nullif(max(value) - min(value), 0), 1), 'data'
FROM (UNPIVOT base ON {MINMAX_LIST} INTO NAME variable VALUE value) GROUP BY variable
"""

ONE_HOT_ENCODE = f"""
SELECT rental_id, categoria_nombre, pelicula_clasificacion,
    [(genre = categoria_nombre)::INT FOR genre IN list_sort(genres)] AS genre_flags,
    [(rating = pelicula_clasificacion)::INT FOR rating IN list_sort(ratings)] AS rating_flags
FROM (
    SELECT *,
        (SELECT list(DISTINCT coalesce(categoria_nombre, 'Sin categoria')) FROM rentals) genres,
        (SELECT list(DISTINCT coalesce(pelicula_clasificacion, 'G')) FROM rentals) ratings
    FROM ({CLEAN_TYPED_RENTALS})
)
"""

ENCODE_FIXED_VOCABULARY = f"""
WITH model AS (
    SELECT list_sort([i.feature[5:] FOR i IN inputs IF starts_with(i.feature, 'cat_')]) AS genres,
        list_sort([i.feature[6:] FOR i IN inputs IF starts_with(i.feature, 'clas_')]) AS ratings
    FROM saved_models ORDER BY model_no LIMIT 1
)
SELECT rental_id, categoria_nombre, pelicula_clasificacion,
    coalesce(list_position(genres, categoria_nombre) - 1, 0)::BIGINT AS id_genero,
    [(genre = categoria_nombre)::INT FOR genre IN genres] AS genre_flags,
    [(rating = pelicula_clasificacion)::INT FOR rating IN ratings] AS rating_flags
FROM (
    SELECT *, (SELECT genres FROM model) AS genres, (SELECT ratings FROM model) AS ratings
    FROM ({CLEAN_TYPED_RENTALS})
)
"""

MODEL_DATASET = f"""
SELECT * FROM (
    SELECT * EXCLUDE (categoria_nombre, pelicula_clasificacion) REPLACE ({_ZSCORES}, {_MINMAXES},
        coalesce(array_to_string(pelicula_actores, ', '), '') AS pelicula_actores)
    FROM ({BASE_DATASET})
) JOIN ({ONE_HOT_ENCODE}) USING (rental_id)
"""

ASSEMBLE_FEATURES = f"""
SELECT rental_id,
    [ingreso, pelicula_duracion, pelicula_precio_renta, veces_alquilada_pelicula,
        alquileres_por_cliente, variedad_generos_cliente, id_genero, duracion_alquiler,
        pelicula_costo_reposicion, pelicula_cantidad_actores, pelicula_popularidad_actores
    ]::FLOAT[] || genre_flags::FLOAT[] || rating_flags::FLOAT[] AS features,
    [{LABEL_LIST}] AS targets
FROM ({MODEL_DATASET})
"""


def round_ratio_half_even(numerator: str, denominator: str) -> str:
    """Return SQL that rounds a ratio of non-negative integers to two decimals, half to even."""
    quotient = f"(100 * {numerator} // {denominator})"
    remainder = f"(100 * {numerator} % {denominator})"
    return (
        f"({quotient} + (2 * {remainder} + {quotient} % 2 > {denominator})::INT) / 100"
    )


DATA_SUFFICIENCY = f"""
SELECT n AS total_registros, n - (n + 4) // 5 AS n_entrenamiento, (n + 4) // 5 AS n_testeo,
    inputs::INT AS variables_entrada, 8 AS etiquetas_salida, 160 * inputs AS min_recomendado,
    {round_ratio_half_even("n_entrenamiento", "min_recomendado")} AS factor_cobertura
FROM (
    SELECT count(*) AS n,
        11 + count(DISTINCT categoria_nombre) + count(DISTINCT pelicula_clasificacion) AS inputs
    FROM ({CLEAN_TYPED_RENTALS})
)
"""
