"""DuckDB SQL equivalents of the feature and label queries."""

from rentalscope.queries.cleaning_sql import CLEAN_TYPED_RENTALS, EXTRACT_RENTALS

LABEL_LIST = """es_ingreso_alto, renta_fin_de_semana, cliente_prefiere_genero, renta_larga,
    rango_precio_renta, grupo_edad_pelicula, nivel_fidelidad_cliente, popularidad_pelicula"""


def _enriched_sql(clean_rentals_sql: str) -> str:
    return f"""
WITH clean AS ({clean_rentals_sql}), casts AS (
    SELECT rental_id, avg(appearances) AS popularity
    FROM (
        SELECT rental_id, count(*) OVER (PARTITION BY actor) AS appearances
        FROM (SELECT rental_id, unnest(pelicula_actores) AS actor FROM clean)
    ) GROUP BY rental_id
), featured AS (
    SELECT clean.*,
        count(*) OVER (PARTITION BY pelicula_ref) AS veces_alquilada_pelicula,
        count(*) OVER (PARTITION BY cliente_ref) AS alquileres_por_cliente,
        count(DISTINCT categoria_nombre) OVER (PARTITION BY cliente_ref)
            AS variedad_generos_cliente,
        count(*) OVER (PARTITION BY cliente_ref, categoria_nombre) AS genre_rentals,
        dense_rank() OVER (ORDER BY categoria_nombre) - 1 AS id_genero,
        coalesce(popularity, 0) AS pelicula_popularidad_actores,
        quantile_cont(ingreso, 0.75) OVER (PARTITION BY categoria_nombre) AS genre_p75,
        median(duracion_alquiler::DOUBLE) OVER () AS median_days
    FROM clean LEFT JOIN casts USING (rental_id)
)
SELECT *, alquileres_por_cliente / variedad_generos_cliente AS customer_mean,
    (ingreso >= genre_p75 - 1e-12)::INT AS es_ingreso_alto,
    coalesce(isodow(tiempo_fecha) IN (5, 6, 7), false)::INT AS renta_fin_de_semana,
    (genre_rentals * variedad_generos_cliente > alquileres_por_cliente)::INT
        AS cliente_prefiere_genero,
    (duracion_alquiler > median_days)::INT AS renta_larga,
    (pelicula_precio_renta > 1)::INT + (pelicula_precio_renta > 3)::INT AS rango_precio_renta,
    CASE pelicula_clasificacion WHEN 'PG-13' THEN 1 WHEN 'R' THEN 2 WHEN 'NC-17' THEN 2 ELSE 0 END
        AS grupo_edad_pelicula,
    (alquileres_por_cliente > 20)::INT + (alquileres_por_cliente > 30)::INT
        AS nivel_fidelidad_cliente,
    (veces_alquilada_pelicula > 12)::INT + (veces_alquilada_pelicula > 22)::INT
        AS popularidad_pelicula
FROM featured
"""


def _base_dataset_sql(clean_rentals_sql: str) -> str:
    return f"""
SELECT rental_id, cliente_ref, pelicula_ref, pelicula_titulo, categoria_nombre, ingreso,
    tiempo_fecha, pelicula_duracion, pelicula_precio_renta, pelicula_clasificacion,
    veces_alquilada_pelicula, alquileres_por_cliente, variedad_generos_cliente, id_genero,
    duracion_alquiler, pelicula_costo_reposicion, pelicula_actores, pelicula_cantidad_actores,
    pelicula_popularidad_actores, {LABEL_LIST}
FROM ({_enriched_sql(clean_rentals_sql)})
"""


ENRICHED_RENTALS = _enriched_sql(CLEAN_TYPED_RENTALS)

BASE_DATASET = _base_dataset_sql(CLEAN_TYPED_RENTALS)

BUILD_DATASETS = _base_dataset_sql(EXTRACT_RENTALS)

FILM_POPULARITY = f"""
SELECT DISTINCT pelicula_ref, veces_alquilada_pelicula, popularidad_pelicula FROM ({BASE_DATASET})
"""

CUSTOMER_LOYALTY = f"""
SELECT DISTINCT cliente_ref, alquileres_por_cliente, variedad_generos_cliente,
    nivel_fidelidad_cliente
FROM ({BASE_DATASET})
"""

ACTOR_FREQUENCY = f"""
SELECT actor, count(*) AS appearances
FROM (SELECT unnest(pelicula_actores) AS actor FROM ({CLEAN_TYPED_RENTALS})) GROUP BY actor
"""

CUSTOMER_GENRE_AFFINITY = f"""
SELECT DISTINCT cliente_ref, categoria_nombre, genre_rentals AS rentals, customer_mean,
    cliente_prefiere_genero AS preferred
FROM ({ENRICHED_RENTALS})
"""

ATTACH_HISTORY_COUNTS = f"""
SELECT rental_id, veces_alquilada_pelicula, alquileres_por_cliente, variedad_generos_cliente
FROM ({BASE_DATASET})
"""

CAST_POPULARITY = (
    f"SELECT rental_id, pelicula_popularidad_actores FROM ({BASE_DATASET})"
)

GENRE_REVENUE_THRESHOLDS = f"""
SELECT categoria_nombre, count(*) AS n, quantile_cont(ingreso, 0.75) AS genre_p75
FROM ({CLEAN_TYPED_RENTALS}) GROUP BY categoria_nombre
"""

LABEL_HIGH_REVENUE = (
    f"SELECT rental_id, genre_p75, es_ingreso_alto FROM ({ENRICHED_RENTALS})"
)

LABEL_PREFERS_GENRE = f"""
SELECT rental_id, genre_rentals, customer_mean, cliente_prefiere_genero FROM ({ENRICHED_RENTALS})
"""

LABEL_LONG_RENTAL = (
    f"SELECT rental_id, median_days, renta_larga FROM ({ENRICHED_RENTALS})"
)

LABEL_WEEKEND_PRICE_AUDIENCE = f"""
SELECT rental_id, renta_fin_de_semana, rango_precio_renta, grupo_edad_pelicula FROM ({BASE_DATASET})
"""

LABEL_HISTORY_TIERS = f"""
SELECT rental_id, nivel_fidelidad_cliente, popularidad_pelicula FROM ({BASE_DATASET})
"""

ENCODE_ENTITY_CODES = f"""
SELECT rental_id, dense_rank() OVER (ORDER BY categoria_nombre) - 1 AS id_genero,
    dense_rank() OVER (ORDER BY cliente_ref) - 1 AS customer_code,
    dense_rank() OVER (ORDER BY pelicula_ref) - 1 AS film_code
FROM ({CLEAN_TYPED_RENTALS})
"""

LABEL_CLASS_BALANCE = f"""
WITH names(label, names) AS (VALUES
    ('es_ingreso_alto', ['Normal', 'Alto']),
    ('renta_fin_de_semana', ['Laborable', 'Fin de Semana']),
    ('cliente_prefiere_genero', ['Baja Afinidad', 'Alta Afinidad']),
    ('renta_larga', ['Corto', 'Largo']),
    ('rango_precio_renta', ['Económico', 'Estándar', 'Premium']),
    ('grupo_edad_pelicula', ['Infantil', 'Adolescentes', 'Adultos']),
    ('nivel_fidelidad_cliente', ['Bronce', 'Plata', 'Oro']),
    ('popularidad_pelicula', ['Baja', 'Media', 'Alta'])
)
SELECT label, class_id, any_value(names[class_id + 1]) AS class_name, count(*) AS rentals,
    count(*) / (SELECT count(*) FROM rentals) AS share
FROM (UNPIVOT ({BASE_DATASET}) ON {LABEL_LIST} INTO NAME label VALUE class_id)
JOIN names USING (label) GROUP BY label, class_id
"""

BALANCED_TIER_EDGES = f"""
WITH counts AS (
    SELECT variable, value, count(*) OVER (PARTITION BY variable ORDER BY value) AS up_to,
        count(*) OVER (PARTITION BY variable) AS n
    FROM (
        UNPIVOT ({ATTACH_HISTORY_COUNTS}) ON alquileres_por_cliente, veces_alquilada_pelicula
        INTO NAME variable VALUE value
    )
), edges AS (
    SELECT variable, min(value) FILTER (3 * up_to >= n) AS low_edge,
        min(value) FILTER (3 * up_to >= 2 * n) AS high_edge
    FROM counts GROUP BY variable
)
SELECT variable, low_edge, high_edge, count(*) FILTER (value <= low_edge) AS rentals_low,
    count(*) FILTER (value > low_edge AND value <= high_edge) AS rentals_mid,
    count(*) FILTER (value > high_edge) AS rentals_high
FROM counts JOIN edges USING (variable) GROUP BY ALL
"""

_EARLIER_RENTALS = (
    f"{CLEAN_TYPED_RENTALS} WHERE stored_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'"
)

REFRESH_BASE_DATASET = f"""
SELECT rental_id,
    CASE WHEN old_labels IS NULL THEN 'new' WHEN old_labels = [{LABEL_LIST}] THEN 'same'
        ELSE 'relabelled' END AS change,
    veces_alquilada_pelicula, alquileres_por_cliente, variedad_generos_cliente,
    pelicula_popularidad_actores, id_genero, {LABEL_LIST}
FROM ({BASE_DATASET})
LEFT JOIN (
    SELECT rental_id, [{LABEL_LIST}] AS old_labels FROM ({_base_dataset_sql(_EARLIER_RENTALS)})
) USING (rental_id)
"""
