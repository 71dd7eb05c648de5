"""DuckDB SQL equivalents of the cleaning queries."""

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_ISO_PATTERN = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?)?"

READABLE_DOCUMENTS = """
SELECT rental_id, doc FROM (SELECT DISTINCT rental_id, doc FROM rental_docs)
WHERE CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' END
"""

UNREADABLE_DOCUMENTS = (
    f"SELECT rental_id, doc FROM rental_docs EXCEPT ({READABLE_DOCUMENTS})"
)

# One row per document and field, with the first non-null JSON path and its value parsed as
# text, number, timestamp and list of names.
FIELD_READINGS = rf"""
WITH fields(field, paths) AS (VALUES
    ('cliente_ref', ['cliente_nombre_completo', 'cliente.nombre_completo',
        'dimensiones.cliente.nombre_completo', 'cliente.nombre', 'dimensiones.cliente.nombre',
        'id_cliente', 'cliente.id_cliente', 'dimensiones.cliente.id_cliente']),
    ('pelicula_ref', ['pelicula_titulo', 'pelicula.titulo', 'dimensiones.pelicula.titulo',
        'id_pelicula', 'pelicula.id_pelicula', 'dimensiones.pelicula.id_pelicula']),
    ('pelicula_titulo', ['pelicula_titulo', 'pelicula.titulo', 'dimensiones.pelicula.titulo']),
    ('categoria_nombre', ['categoria_nombre', 'categoria.nombre', 'dimensiones.categoria.nombre']),
    ('ingreso', ['ingreso']),
    ('tiempo_fecha', ['tiempo_fecha', 'tiempo.fecha']),
    ('pelicula_duracion', ['pelicula_duracion', 'pelicula.duracion']),
    ('pelicula_precio_renta', ['pelicula_precio_renta', 'pelicula.precio_renta']),
    ('pelicula_clasificacion', ['pelicula_clasificacion', 'pelicula.clasificacion']),
    ('duracion_alquiler', ['duracion_alquiler']),
    ('pelicula_costo_reposicion', ['pelicula_costo_reposicion', 'pelicula.costo_reposicion']),
    ('pelicula_actores', ['pelicula_actores', 'pelicula.actores']),
    ('pelicula_cantidad_actores', ['pelicula_cantidad_actores', 'pelicula.cantidad_actores']),
    ('listed_film', ['pelicula_titulo', 'pelicula.titulo', 'dimensiones.pelicula.titulo',
        'id_pelicula', 'pelicula.id_pelicula']),
    ('listed_title', ['pelicula_titulo', 'pelicula.titulo']),
    ('listed_genre', ['categoria_nombre', 'categoria.nombre']),
    ('listed_customer', ['cliente_nombre_completo', 'cliente.nombre_completo',
        'dimensiones.cliente.nombre_completo', 'id_cliente', 'cliente.id_cliente'])
), origins AS (
    SELECT rental_id, field, doc,
        list_filter(paths, lambda path: json_type(doc, '$.' || path) <> 'NULL')[1] AS origin
    FROM (
        SELECT *, unnest((SELECT list(fields) FROM fields), max_depth := 2)
        FROM ({READABLE_DOCUMENTS})
    )
), picked AS (
    SELECT rental_id, field, origin, json_extract(doc, '$.' || origin) AS value,
        json_type(value) AS kind, json_extract(value, '$.*') AS members
    FROM origins
), texts AS (
    SELECT *,
        CASE WHEN len(members) = 1 AND json_type(members[1]) = 'VARCHAR'
            AND json_keys(value)[1] IN ('$oid', '$date', '$numberLong', '$numberDecimal')
            AND (field <> 'tiempo_fecha' OR json_keys(value)[1] = '$date')
        THEN json_extract_string(members[1], '$') ELSE json_extract_string(value, '$') END AS text
    FROM picked
), stripped AS (
    SELECT *, regexp_replace(text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS trimmed,
        replace(replace(replace(replace(trimmed, ' ', ''), '$', ''), 'Euro', ''), '€', '') AS bare
    FROM texts
), numerals AS (
    SELECT *, CASE
        WHEN field <> 'ingreso' THEN trimmed
        WHEN bare LIKE '%,%' AND bare LIKE '%.%' THEN replace(bare, ',', '')
        WHEN len(string_split(bare, ',')) = 2 AND length(split_part(bare, ',', 2)) <= 2
            THEN replace(bare, ',', '.')
        WHEN bare LIKE '%,%' THEN replace(bare, ',', '')
        WHEN bare LIKE '%.%.%' THEN
            array_to_string(string_split(bare, '.')[:-2], '') || '.' || string_split(bare, '.')[-1]
        ELSE bare END AS numeral,
        CASE kind WHEN 'ARRAY' THEN json_extract(value, '$[*]') WHEN 'OBJECT' THEN members
        END AS items
    FROM stripped
)
SELECT rental_id, field, origin, text,
    CASE WHEN kind = 'BOOLEAN' THEN (text = 'true')::DOUBLE
        WHEN regexp_full_match(numeral, '{DECIMAL_PATTERN}') AND abs(try_cast(numeral AS DOUBLE))
            < if(field = 'duracion_alquiler', 2 ** 63, 'infinity'::DOUBLE)
        THEN try_cast(numeral AS DOUBLE) END AS number,
    CASE WHEN regexp_full_match(text, '{_ISO_PATTERN}')
        THEN try_cast(rtrim(text, 'Z') AS TIMESTAMP) END AS moment,
    list_sort([
        json_extract_string(name, '$')
        FOR name IN [
            CASE WHEN json_type(item) <> 'OBJECT' THEN item
                WHEN json_extract_string(item, '$.nombre_actor') <> ''
                THEN json_extract(item, '$.nombre_actor') ELSE json_extract(item, '$.nombre') END
            FOR item IN items
        ]
        IF json_type(name) = 'VARCHAR' AND json_extract_string(name, '$') <> ''
    ]) AS names
FROM numerals
"""


def _field_value_sql(
    field: str, value_column: str = "number", default: str = "0"
) -> str:
    return f"coalesce(any_value({value_column}) FILTER (field = '{field}'), {default})"


EXTRACT_RENTALS = f"""
SELECT rental_id,
    {_field_value_sql("cliente_ref", "text", "'None'")} AS cliente_ref,
    {_field_value_sql("pelicula_ref", "text", "'None'")} AS pelicula_ref,
    {_field_value_sql("pelicula_titulo", "text", "'None'")} AS pelicula_titulo,
    {_field_value_sql("categoria_nombre", "text", "'Sin categoria'")} AS categoria_nombre,
    {_field_value_sql("ingreso")} AS ingreso,
    any_value(if(origin IS NULL, TIMESTAMP '2005-01-01', moment))
        FILTER (field = 'tiempo_fecha') AS tiempo_fecha,
    {_field_value_sql("pelicula_duracion")} AS pelicula_duracion,
    {_field_value_sql("pelicula_precio_renta")} AS pelicula_precio_renta,
    {_field_value_sql("pelicula_clasificacion", "text", "'G'")} AS pelicula_clasificacion,
    trunc({_field_value_sql("duracion_alquiler")})::BIGINT AS duracion_alquiler,
    {_field_value_sql("pelicula_costo_reposicion")} AS pelicula_costo_reposicion,
    {_field_value_sql("pelicula_actores", "names", "[]")} AS pelicula_actores,
    {_field_value_sql("pelicula_cantidad_actores")} AS pelicula_cantidad_actores
FROM ({FIELD_READINGS}) GROUP BY rental_id
"""

RESOLVE_ENTITY_KEYS = f"""
SELECT rental_id, cliente_ref, pelicula_ref, pelicula_titulo FROM ({EXTRACT_RENTALS})
"""

CLEAN_MONEY = f"SELECT rental_id, ingreso FROM ({EXTRACT_RENTALS})"

CLEAN_DATES = f"SELECT rental_id, tiempo_fecha FROM ({EXTRACT_RENTALS})"

CLEAN_NUMBERS = f"""
SELECT rental_id, pelicula_duracion, pelicula_precio_renta, duracion_alquiler,
    pelicula_costo_reposicion, pelicula_cantidad_actores
FROM ({EXTRACT_RENTALS})
"""

NORMALIZE_ACTORS = f"""
SELECT rental_id, pelicula_actores,
    coalesce(array_to_string(pelicula_actores, ', '), '') AS actors_text
FROM ({EXTRACT_RENTALS})
"""

FILM_CATALOG = f"""
WITH listed AS (
    SELECT rental_id,
        {_field_value_sql("listed_film", "text", "'None'")} AS pelicula_ref,
        {_field_value_sql("listed_title", "text", "'None'")} AS pelicula_titulo,
        {_field_value_sql("listed_genre", "text", "'Sin categoria'")} AS categoria_nombre
    FROM ({FIELD_READINGS}) GROUP BY rental_id
    QUALIFY row_number() OVER (PARTITION BY pelicula_ref ORDER BY rental_id) = 1
)
SELECT * EXCLUDE (rental_id),
    row_number() OVER (ORDER BY nullif(pelicula_titulo, 'None') NULLS FIRST, pelicula_ref)
        AS position
FROM listed
"""

CUSTOMER_DIRECTORY = f"""
SELECT cliente_ref, row_number() OVER (ORDER BY nullif(cliente_ref, 'None') NULLS FIRST) AS position
FROM (
    SELECT DISTINCT coalesce(text, 'None') AS cliente_ref
    FROM ({FIELD_READINGS}) WHERE field = 'listed_customer'
)
"""

FIELD_SOURCE_AUDIT = f"""
SELECT field, coalesce(origin, 'default') AS origin, count(*) AS documents,
    count(*) FILTER (origin IS NOT NULL AND CASE
        WHEN field IN ('cliente_ref', 'pelicula_ref', 'pelicula_titulo', 'categoria_nombre',
            'pelicula_clasificacion') THEN false
        WHEN field = 'tiempo_fecha' THEN moment IS NULL
        WHEN field = 'pelicula_actores' THEN names IS NULL
        ELSE number IS NULL END) AS discarded
FROM ({FIELD_READINGS}) WHERE field NOT LIKE 'listed%' GROUP BY 1, 2
"""

EXTRACTION_SUMMARY = f"""
SELECT 'rentals' AS table_name, count(*) AS row_count, 14 AS column_count
    FROM ({READABLE_DOCUMENTS})
UNION ALL SELECT 'films', count(*), 4 FROM ({FILM_CATALOG})
UNION ALL SELECT 'customers', count(*), 2 FROM ({CUSTOMER_DIRECTORY})
UNION ALL SELECT 'unreadable', count(*), 2 FROM ({UNREADABLE_DOCUMENTS})
"""


def _clean_flat_sql(source: str) -> str:
    return f"""
SELECT rental_id,
    coalesce(cliente_nombre_completo, id_cliente::VARCHAR, 'None') AS cliente_ref,
    coalesce(pelicula_titulo, id_pelicula::VARCHAR, 'None') AS pelicula_ref,
    coalesce(pelicula_titulo, 'None') AS pelicula_titulo,
    coalesce(categoria_nombre, 'Sin categoria') AS categoria_nombre,
    if(isfinite(ingreso), ingreso, 0) AS ingreso,
    coalesce(tiempo_fecha, TIMESTAMP '2005-01-01') AS tiempo_fecha,
    coalesce(pelicula_duracion, 0)::DOUBLE AS pelicula_duracion,
    if(isfinite(pelicula_precio_renta), pelicula_precio_renta, 0) AS pelicula_precio_renta,
    coalesce(pelicula_clasificacion, 'G') AS pelicula_clasificacion,
    coalesce(duracion_alquiler, 0)::BIGINT AS duracion_alquiler,
    if(isfinite(pelicula_costo_reposicion), pelicula_costo_reposicion, 0)
        AS pelicula_costo_reposicion,
    coalesce(list_sort([name FOR name IN pelicula_actores IF name <> '']), []) AS pelicula_actores,
    coalesce(pelicula_cantidad_actores, 0)::DOUBLE AS pelicula_cantidad_actores
FROM {source}
"""


CLEAN_TYPED_RENTALS = _clean_flat_sql("rentals")

PREVIEW_ROWS = f"{CLEAN_TYPED_RENTALS} ORDER BY rental_id LIMIT 3"

_FLATTENED_NESTED_RENTALS = """(
SELECT rental_id, id_cliente, id_pelicula, ingreso, duracion_alquiler,
    coalesce(cliente.nombre_completo, cliente.nombre) AS cliente_nombre_completo,
    pelicula.titulo AS pelicula_titulo, categoria.nombre AS categoria_nombre,
    tiempo.fecha AS tiempo_fecha, pelicula.duracion AS pelicula_duracion,
    pelicula.precio_renta AS pelicula_precio_renta,
    pelicula.clasificacion AS pelicula_clasificacion,
    pelicula.costo_reposicion AS pelicula_costo_reposicion,
    [coalesce(nullif(a.nombre_actor, ''), a.nombre) FOR a IN pelicula.actores] AS pelicula_actores,
    pelicula.cantidad_actores AS pelicula_cantidad_actores
FROM nested_rentals
)"""

UNIFY_RENTAL_SOURCES = f"""
SELECT 'rentals' AS source, * FROM ({CLEAN_TYPED_RENTALS})
UNION ALL SELECT 'nested_rentals', * FROM ({_clean_flat_sql(_FLATTENED_NESTED_RENTALS)})
UNION ALL SELECT 'rental_docs', * FROM ({EXTRACT_RENTALS})
"""
