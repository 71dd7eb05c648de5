"""DuckDB SQL for the profile and request queries, up to building the model input features."""

from rentalscope.queries.cleaning_sql import DECIMAL_PATTERN
from rentalscope.queries.encoding_sql import PREDICTOR_LIST, round_ratio_half_even
from rentalscope.queries.statistics_sql import OBSERVED_VALUES

FILM_PROFILES = f"""
WITH credits AS (
    SELECT rental_id, count(*) OVER (PARTITION BY actor.nombre_actor) AS appearances
    FROM (SELECT rental_id, unnest(pelicula.actores) AS actor FROM nested_rentals)
    WHERE actor.nombre_actor <> ''
), casts AS (
    SELECT rental_id, {round_ratio_half_even("sum(appearances)", "count(*)")} AS popularity
    FROM credits GROUP BY rental_id
)
SELECT id_pelicula, coalesce(pelicula.titulo, '') AS titulo,
    coalesce(pelicula.duracion, 120)::BIGINT AS duracion,
    coalesce(pelicula.clasificacion, 'PG') AS clasificacion,
    if(isfinite(pelicula.precio_renta), pelicula.precio_renta, 2.99) AS precio_renta,
    if(isfinite(pelicula.costo_reposicion), pelicula.costo_reposicion, 19.99) AS costo_reposicion,
    coalesce(pelicula.cantidad_actores, 5)::BIGINT AS cantidad_actores,
    coalesce(categoria.nombre, 'Comedia') AS categoria,
    coalesce(popularity, 0) AS popularidad_actores,
    count(*) OVER (PARTITION BY id_pelicula) AS veces_alquilada
FROM nested_rentals LEFT JOIN casts USING (rental_id) WHERE id_pelicula IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_pelicula ORDER BY rental_id) = 1
"""

CUSTOMER_PROFILES = """
SELECT id_cliente,
    coalesce(nullif(first(cliente.nombre_completo ORDER BY rental_id), ''),
        'Cliente ' || id_cliente) AS nombre_completo,
    count(*) AS alquileres, count(DISTINCT coalesce(categoria.nombre, '')) AS variedad_generos
FROM nested_rentals WHERE id_cliente IS NOT NULL GROUP BY id_cliente
"""

_NUMERIC_DEFAULTS = dict(
    zip(
        PREDICTOR_LIST.split(", "),
        (4.99, 15, 25, 5, 19.99, 120, 2.99, 8, 5, 120),
        strict=True,
    )
)


def _number_field_sql(key: str, default: float) -> str:
    trimmed = rf"regexp_replace(json_extract_string(body, '$.{key}'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"
    return f"""CASE WHEN json_type(body, '$.{key}') IS NULL THEN {default}::DOUBLE
        WHEN json_type(body, '$.{key}') = 'BOOLEAN' THEN ({trimmed} = 'true')::DOUBLE
        WHEN regexp_full_match({trimmed}, '{DECIMAL_PATTERN}') AND isfinite(try_cast({trimmed} AS DOUBLE))
        THEN try_cast({trimmed} AS DOUBLE) END AS {key}"""


def _text_field_sql(key: str, default: str) -> str:
    return f"""CASE WHEN json_type(body, '$.{key}') IS NULL THEN '{default}'
        WHEN json_type(body, '$.{key}') = 'VARCHAR' THEN json_extract_string(body, '$.{key}')
        END AS {key}"""


_NUMBERS = ", ".join(
    _number_field_sql(key, default) for key, default in _NUMERIC_DEFAULTS.items()
)
_BAD_NUMBERS = " ".join(
    f"WHEN {key} IS NULL THEN '{key} is not a finite number.'"
    for key in _NUMERIC_DEFAULTS
)

PARSED_REQUESTS = f"""
SELECT *, CASE WHEN body IS NULL THEN 'The body is not a JSON object.' {_BAD_NUMBERS}
    WHEN json_type(body, '$.genero') IN ('ARRAY', 'OBJECT') THEN 'genero is not a single value.'
    END AS error
FROM (
    SELECT *, {_NUMBERS}, {_text_field_sql("genero", "Comedia")}, {_text_field_sql("clasificacion", "PG")}
    FROM (
        SELECT DISTINCT request_id,
            CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS body
        FROM score_requests
    )
)
"""

VALIDATE_REQUESTS = f"""
WITH parsed AS ({PARSED_REQUESTS})
SELECT request_id, accepted, {PREDICTOR_LIST}, genero, clasificacion
FROM (SELECT request_id, error IS NULL AS accepted FROM parsed)
LEFT JOIN (SELECT * FROM parsed WHERE error IS NULL) USING (request_id)
"""

REQUEST_REJECTIONS = f"""
SELECT error, count(*) AS requests, min(request_id) AS first_request_id
FROM ({PARSED_REQUESTS}) WHERE error IS NOT NULL GROUP BY error
"""

REQUEST_DRIFT = f"""
WITH pooled AS (
    SELECT variable, value, 0 AS asked FROM ({OBSERVED_VALUES})
    UNION ALL SELECT variable, value, 1
    FROM (UNPIVOT ({VALIDATE_REQUESTS}) ON {PREDICTOR_LIST} INTO NAME variable VALUE value)
), placed AS (
    SELECT *,
        sum(asked) OVER up_to / sum(asked) OVER whole
            - sum(1 - asked) OVER up_to / sum(1 - asked) OVER whole AS gap,
        value NOT BETWEEN min(value) FILTER (asked = 0) OVER whole
            AND max(value) FILTER (asked = 0) OVER whole AS is_outside
    FROM pooled
    WINDOW whole AS (PARTITION BY variable), up_to AS (PARTITION BY variable ORDER BY value)
)
SELECT variable, count(*) FILTER (asked = 0) AS rentals, count(*) FILTER (asked = 1) AS requests,
    max(abs(gap)) AS ks_distance, avg(is_outside::INT) FILTER (asked = 1) AS outside_share
FROM placed GROUP BY variable
"""

_RAW_NUMBERS = " ".join(f"WHEN '{key}' THEN {key}" for key in _NUMERIC_DEFAULTS)

PREPARE_REQUEST_FEATURES = f"""
SELECT request_id, [
    (CASE slot.feature {_RAW_NUMBERS}
        WHEN 'id_genero' THEN coalesce(list_position(genre_inputs, 'cat_' || genero) - 1, 0)
        WHEN 'cat_' || genero THEN 1 WHEN 'clas_' || clasificacion THEN 1 ELSE 0
    END - slot.center) / slot.spread
    FOR slot IN inputs
] AS features
FROM (
    SELECT *,
        list_sort([i.feature FOR i IN inputs IF starts_with(i.feature, 'cat_')]) AS genre_inputs
    FROM (
        SELECT *, (SELECT arg_min(inputs, model_no) FROM saved_models) AS inputs
        FROM ({VALIDATE_REQUESTS}) WHERE accepted
    )
)
"""

FILL_FORM_REQUESTS = f"""
SELECT DISTINCT request_id, film.id_pelicula IS NOT NULL AS film_found,
    customer.id_cliente IS NOT NULL AS customer_found,
    if(isfinite(ingreso), ingreso, 4.99) AS ingreso,
    coalesce(veces_alquilada, 15)::DOUBLE AS veces_alquilada_pelicula,
    coalesce(alquileres, 25)::DOUBLE AS alquileres_por_cliente,
    coalesce(duracion_alquiler, 5)::DOUBLE AS duracion_alquiler,
    coalesce(costo_reposicion, 19.99) AS pelicula_costo_reposicion,
    coalesce(duracion, 120)::DOUBLE AS pelicula_duracion,
    coalesce(precio_renta, 2.99) AS pelicula_precio_renta,
    coalesce(variedad_generos, 8)::DOUBLE AS variedad_generos_cliente,
    coalesce(cantidad_actores, 5)::DOUBLE AS pelicula_cantidad_actores,
    coalesce(popularidad_actores, 120) AS pelicula_popularidad_actores,
    coalesce(categoria, 'Comedia') AS genero, coalesce(clasificacion, 'PG') AS clasificacion
FROM form_requests form
LEFT JOIN ({FILM_PROFILES}) film ON form.id_pelicula = film.id_pelicula
LEFT JOIN ({CUSTOMER_PROFILES}) customer ON form.id_cliente = customer.id_cliente
"""
