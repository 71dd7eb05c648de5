"""DuckDB SQL equivalents of the business and data quality reports."""

from rentalscope.queries.cleaning_sql import CLEAN_TYPED_RENTALS
from rentalscope.queries.features_sql import BASE_DATASET

REVENUE_BY_PERIOD = f"""
SELECT grain, period, count(*) AS rentals, fsum(ingreso) AS revenue
FROM (
    UNPIVOT (
        SELECT ingreso, strftime(tiempo_fecha, '%Y-%m-%d') AS day,
            strftime(tiempo_fecha, '%Y-%m') AS month, strftime(tiempo_fecha, '%Y') AS year,
            'all' AS "all"
        FROM ({CLEAN_TYPED_RENTALS})
    ) ON day, month, year, "all" INTO NAME grain VALUE period
) GROUP BY ALL
"""

GENRE_PROFITABILITY = f"""
SELECT categoria_nombre, count(*) AS rentals, fsum(ingreso) AS revenue,
    fsum(ingreso) / nullif(sum(fsum(ingreso)) OVER (), 0) AS revenue_share,
    sum(es_ingreso_alto)::BIGINT AS high_rentals,
    sum(es_ingreso_alto * cliente_prefiere_genero)::BIGINT AS high_preferred_rentals,
    fsum(ingreso * es_ingreso_alto * cliente_prefiere_genero) AS high_preferred_revenue
FROM ({BASE_DATASET}) GROUP BY categoria_nombre
"""

CUSTOMER_VALUE = f"""
SELECT *, rank() OVER (ORDER BY revenue DESC) AS place FROM (
    SELECT cliente_ref, count(*) AS rentals, sum(es_ingreso_alto)::BIGINT AS high_rentals,
        nivel_fidelidad_cliente, round(sum(ingreso::DECIMAL(30, 8)), 2)::DOUBLE AS revenue
    FROM ({BASE_DATASET}) GROUP BY cliente_ref, nivel_fidelidad_cliente
)
"""

RENTAL_SEASONALITY = """
WITH dated AS (
    SELECT coalesce(categoria_nombre, 'Sin categoria') AS categoria_nombre,
        month(tiempo_fecha)::INT AS month, (isodow(tiempo_fecha) >= 5)::INT AS weekend
    FROM rentals WHERE tiempo_fecha IS NOT NULL
), months AS (
    SELECT *, unnest(range(1, 13))::INT AS month
    FROM (SELECT categoria_nombre, count(*) AS total FROM dated GROUP BY categoria_nombre)
)
SELECT categoria_nombre, month, count(weekend) AS rentals,
    12 * count(weekend) / any_value(total) AS seasonal_index, avg(weekend) AS weekend_share
FROM months LEFT JOIN dated USING (categoria_nombre, month) GROUP BY categoria_nombre, month
"""

NAMESAKE_KEYS = """
WITH named AS (
    SELECT 'cliente' AS entity, cliente_nombre_completo AS name, id_cliente AS id FROM rentals
    UNION ALL SELECT 'pelicula', pelicula_titulo, id_pelicula FROM rentals
)
SELECT entity, name, count(DISTINCT id) AS ids, count(*) AS rentals, max(own) AS largest_id_rentals
FROM (SELECT *, count(id) OVER (PARTITION BY entity, name, id) AS own FROM named)
WHERE name IS NOT NULL GROUP BY entity, name HAVING ids >= 2
"""

DOUBLE_ENTRIES = f"""
SELECT list_min(ids) AS first_rental_id, list_max(ids) AS last_rental_id, cliente_ref, pelicula_ref,
    tiempo_fecha, len(ids) AS entries, (len(ids) - 1) * ingreso AS repeated_revenue
FROM (
    SELECT * EXCLUDE (rental_id), list(rental_id) AS ids FROM ({CLEAN_TYPED_RENTALS}) GROUP BY ALL
)
WHERE len(ids) > 1
"""
