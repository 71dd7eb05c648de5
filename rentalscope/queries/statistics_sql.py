"""DuckDB SQL for the exact statistics, except those needing a normal CDF, which DuckDB lacks."""

from rentalscope.domain import SCATTER_PAIRS
from rentalscope.queries.encoding_sql import PREDICTOR_LIST
from rentalscope.queries.features_sql import BASE_DATASET, LABEL_LIST

OBSERVED_VALUES = f"""
SELECT rental_id, variable, value
FROM (UNPIVOT ({BASE_DATASET}) ON {PREDICTOR_LIST} INTO NAME variable VALUE value)
"""

LABEL_VALUES = f"""
SELECT rental_id, label, class_id
FROM (UNPIVOT ({BASE_DATASET}) ON {LABEL_LIST} INTO NAME label VALUE class_id)
"""


def _matrices_sql(agg_expr: str) -> str:
    return f"""
WITH long AS (
    SELECT 'predictores' AS variable_set, * FROM ({OBSERVED_VALUES})
    UNION ALL SELECT 'etiquetas', * FROM ({LABEL_VALUES})
)
SELECT variable_set, a.variable AS col_a, b.variable AS col_b, {agg_expr} AS value
FROM long a JOIN long b USING (variable_set, rental_id) GROUP BY ALL
"""


COVARIANCE_MATRICES = _matrices_sql("covar_samp(a.value, b.value)")

CORRELATION_MATRICES = _matrices_sql("nullif(corr(a.value, b.value), 'nan'::DOUBLE)")

DENSITY_HISTOGRAMS = f"""
WITH observed AS ({OBSERVED_VALUES}), spans AS (
    SELECT variable, count(*) AS n, min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
        max(value) + if(min(value) = max(value), 0.5, 0) AS hi, (hi - lo) / 30 AS width
    FROM observed GROUP BY variable
), bins AS (
    SELECT *, lo + bin * width AS left_edge, if(bin = 29, hi, lo + (bin + 1) * width) AS right_edge
    FROM (SELECT *, unnest(range(30))::INT AS bin FROM spans)
)
SELECT bins.variable, bin, left_edge, right_edge, count(value) AS rentals,
    count(value) / any_value(n * width) AS density
FROM bins LEFT JOIN observed ON bins.variable = observed.variable
    AND value >= left_edge AND value < if(bin = 29, 'infinity'::DOUBLE, right_edge)
GROUP BY ALL
"""

NORMAL_CURVES = f"""
SELECT variable, point, lo + point * (hi - lo) / 199 AS x,
    exp(-pow((x - mean) / sd, 2) / 2) / (sd * sqrt(2 * pi())) AS density
FROM (
    SELECT *, unnest(range(200))::INT AS point FROM (
        SELECT variable, min(value) AS lo, max(value) AS hi, avg(value) AS mean,
            CASE WHEN lo < hi THEN stddev_pop(value) END AS sd
        FROM ({OBSERVED_VALUES}) GROUP BY variable
    )
)
"""

_FENCED_VALUES = f"""
WITH classed AS (SELECT * FROM ({OBSERVED_VALUES}) JOIN ({LABEL_VALUES}) USING (rental_id))
SELECT *, CASE WHEN value < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
    WHEN value > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
FROM classed JOIN (
    SELECT label, class_id, variable, quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM classed GROUP BY ALL
) USING (label, class_id, variable)
"""

BOX_STATS = f"""
SELECT label, class_id, variable, count(*) AS n, q1, median, q3,
    least(min(value) FILTER (side IS NULL), q1) AS whisker_low,
    greatest(max(value) FILTER (side IS NULL), q3) AS whisker_high, count(side) AS outliers
FROM ({_FENCED_VALUES}) GROUP BY label, class_id, variable, q1, median, q3
"""

BOX_OUTLIERS = f"""
SELECT label, class_id, variable, value, side, count(*) AS rentals
FROM ({_FENCED_VALUES}) WHERE side IS NOT NULL GROUP BY ALL
"""

_SCATTER_FIGURES = [
    f"scatter__{label}__{x}__vs__{y}"
    for label, pairs in SCATTER_PAIRS.items()
    for x, y in pairs
]

EXPLORE_DATASET = f"""
WITH marks(folder, figure, value) AS (
    SELECT '01_matrices_correlacion', 'covarianza_' || variable_set, value
    FROM ({COVARIANCE_MATRICES})
    UNION ALL SELECT '01_matrices_correlacion', 'correlacion_' || variable_set, value
    FROM ({CORRELATION_MATRICES})
    UNION ALL SELECT '02_distribuciones', 'dist_' || variable, density FROM ({DENSITY_HISTOGRAMS})
    UNION ALL SELECT '03_qqplots_normalidad', 'qq_' || variable, value FROM ({OBSERVED_VALUES})
    UNION ALL SELECT '04_boxplots_por_etiqueta', concat_ws('__', 'boxplot', label, variable),
        whisker_high
    FROM ({BOX_STATS})
    UNION ALL SELECT '05_dispersiones_bivariadas', unnest({_SCATTER_FIGURES}), NULL
    FROM (SELECT rental_id FROM rentals LIMIT 5000)
)
SELECT folder, figure, count(*) AS marks, max(value) AS peak FROM marks GROUP BY ALL
"""
