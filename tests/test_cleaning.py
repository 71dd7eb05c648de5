"""Hand-worked cases for cleaning. The damaged values and documents are made up for the tests."""

import json
from datetime import datetime
from functools import partial

from rentalscope import domain as d
from rentalscope.functions import parsing
from rentalscope.operators import cleaning
from tests.support import column, documents, collect_records

FLAT_DOC = {
    "cliente_nombre_completo": "Ana Paz",
    "pelicula_titulo": "F1",
    "categoria_nombre": "Drama",
    "ingreso": "$4.99",
    "tiempo_fecha": "2005-05-27",
    "pelicula_duracion": 90,
    "pelicula_precio_renta": 0.99,
    "pelicula_clasificacion": "PG",
    "duracion_alquiler": "5.9",
    "pelicula_costo_reposicion": 9.99,
    "pelicula_actores": ["Y", "X"],
    "pelicula_cantidad_actores": 2,
}
NESTED_DOC = {
    "cliente": {"id_cliente": 2, "nombre_completo": "Bo Sol"},
    "categoria": {"nombre": "Acción"},
    "tiempo": {"fecha": "2005-05-30"},
    "ingreso": "4,99",
    "duracion_alquiler": 3,
    "pelicula": {
        "titulo": "F2",
        "duracion": 120,
        "precio_renta": 2.99,
        "clasificacion": "R",
        "costo_reposicion": 19.99,
        "cantidad_actores": 1,
        "actores": {"7": {"nombre_actor": "Y"}},
    },
}
WRAPPED_DOC = {
    "ingreso": 2,
    "dimensiones": {
        "cliente": {"nombre": "Cy"},
        "categoria": {"nombre": "Niños"},
        "pelicula": {"titulo": "F3", "duracion": 77},
    },
}
MIXED_DOC = {
    "id_cliente": 9,
    "id_pelicula": {"$numberLong": "4"},
    "pelicula_titulo": None,
    "tiempo_fecha": "junk",
    "tiempo": {"fecha": "2005-05-30"},
    "pelicula_duracion": "x",
    "pelicula": {"duracion": 99},
    "pelicula_precio_renta": "$4.99",
}
LAYOUT_DOCS = [
    json.dumps(document)
    for document in (FLAT_DOC, NESTED_DOC, WRAPPED_DOC, MIXED_DOC, {})
]


def assert_cleaned_values(spark, field, cases):
    """Check every (raw value, expected value) pair in ``cases`` for ``field`` in one Spark job."""
    raw_df = documents(spark, *[json.dumps({field: value}) for value, _ in cases])
    cleaned_df = cleaning.unify_documents(
        raw_df, {field: cleaning.RENTAL_FIELDS[field]}
    )
    assert [
        *zip([value for value, _ in cases], column(cleaned_df, field), strict=True)
    ] == cases


def test_normalizes_every_layout_to_the_clean_schema(spark):
    cleaned_rows = collect_records(
        cleaning.unify_documents(documents(spark, *LAYOUT_DOCS)), d.RENTAL_ID
    )
    may_27 = datetime(2005, 5, 27)
    may_30 = datetime(2005, 5, 30)
    default = datetime(2005, 1, 1)
    assert [tuple(row.values()) for row in cleaned_rows] == [
        (
            1,
            "Ana Paz",
            "F1",
            "F1",
            "Drama",
            4.99,
            may_27,
            90,
            0.99,
            "PG",
            5,
            9.99,
            ["X", "Y"],
            2,
        ),
        (
            2,
            "Bo Sol",
            "F2",
            "F2",
            "Acción",
            4.99,
            may_30,
            120,
            2.99,
            "R",
            3,
            19.99,
            ["Y"],
            1,
        ),
        (3, "Cy", "F3", "F3", "Niños", 2, default, 0, 0, "G", 0, 0, [], 0),
        (4, "9", "4", "None", "Sin categoria", 0, None, 0, 0, "G", 0, 0, [], 0),
        (
            5,
            "None",
            "None",
            "None",
            "Sin categoria",
            0,
            default,
            0,
            0,
            "G",
            0,
            0,
            [],
            0,
        ),
    ]


def test_drops_duplicate_and_malformed_documents(spark):
    malformed_docs = (
        "",
        "[]",
        "null",
        '{"ingreso": 1',
        '{"a": 1} x',
        '{"a": 1} {}',
        '{"a": 1}, {}',
    )
    raw_df = documents(spark, "{}", "{}", *malformed_docs)
    assert column(cleaning.unify_documents(raw_df.union(raw_df)), d.RENTAL_ID) == [1, 2]


def test_parses_monetary_amounts(spark):
    valid_cases = [
        ("$4.99", 4.99),
        ("4,99", 4.99),
        (" 4,5 € ", 4.5),
        ("3 Euro", 3),
        ("1,234", 1234),
        ("1,234.56", 1234.56),
        ("1.234.56", 1234.56),
        ("1.234,56", 1.23456),
        ("1.234.567", 1234.567),
        ("1 234,56 €", 1234.56),
        ("1,2,3", 123),
        ("4,", 4),
        (",5", 0.5),
        ("-2,50", -2.5),
        ("-$2.50", -2.5),
        ("1e3", 1000),
        ("\t2.5\n", 2.5),
        (" 2.5", 2.5),
        (-3.25, -3.25),
        (1e300, 1e300),
        (True, 1),
        ({"$numberDecimal": "7.25"}, 7.25),
    ]
    invalid_strings = [
        "5 Euros",
        "5 euro",
        "4.99d",
        "",
        "abc",
        "NaN",
        "inf",
        "1_000",
        "1.2.3,4",
        "٣",
        "true",
    ]
    edge_values = [
        None,
        False,
        [3],
        {"monto": 3},
        {"$numberLong": 3},
        '{"$numberLong":"3"}',
        "1e999",
    ]
    assert_cleaned_values(
        spark,
        d.REVENUE,
        valid_cases + [(value, 0) for value in invalid_strings + edge_values],
    )


def test_parses_numbers(spark):
    valid_cases = [
        (" 95 ", 95),
        ("+.5", 0.5),
        ("5.", 5),
        ("1E2", 100),
        ({"$numberLong": "7"}, 7),
    ]
    invalid_strings = [
        "$2.99",
        "3,5",
        "5f",
        "0x1p3",
        "Infinity",
        "95 min",
        "9 5",
        ".",
        "-",
        "1e",
    ]
    assert_cleaned_values(
        spark, d.LENGTH, valid_cases + [(value, 0) for value in invalid_strings]
    )


def test_truncates_days_toward_zero_within_int64_range(spark):
    cases = [
        (5.9, 5),
        ("-5.9", -5),
        ("-.5", 0),
        ("1.5e2", 150),
        ("7.x", 0),
        (2**53 + 1, 2**53 + 1),
        (2**63 - 1, 2**63 - 1),
        (-(2**63), -(2**63)),
        (2**63, 0),
        (-(2**63) - 1, 0),
        (1e30, 0),
    ]
    assert_cleaned_values(spark, d.RENTAL_DAYS, cases)


def test_parses_dates_without_timezone_conversion(spark):
    valid_cases = [
        ("2024-02-29", datetime(2024, 2, 29)),
        ("2024-02-29 23:59:59", datetime(2024, 2, 29, 23, 59, 59)),
        ("2024-09-08T00:30:00Z", datetime(2024, 9, 8, 0, 30)),
        ({"$date": "2024-01-02T03:04:05.06Z"}, datetime(2024, 1, 2, 3, 4, 5, 60000)),
        (None, datetime(2005, 1, 1)),
    ]
    invalid_values = [
        "2023-02-29",
        "0000-01-01",
        "2024-01-01T24:00:00",
        "2024-01-01T23:59:60",
        "2024-01-01T10:00",
        "2024-01-01T10:00:00.1234567",
        "2024-01-01T10:00:00+02:00",
        "2024-01-01Z",
        "2024-01-01\n",
        "2024-1-1",
        "31/01/2024",
        "",
        20240101,
        {"$oid": "2024-01-01"},
    ]
    assert_cleaned_values(
        spark, d.RENTED_AT, valid_cases + [(value, None) for value in invalid_values]
    )


def test_supports_custom_date_formats_and_money_columns(spark):
    parse_day_first = partial(parsing.parse_wall_time, other_formats=["dd/MM/yyyy"])
    field_types = {
        d.RENTED_AT: cleaning.TIMESTAMP_NTZ._replace(parse=parse_day_first),
        d.PRICE: cleaning.MONEY,
    }
    fields = {
        name: cleaning.RENTAL_FIELDS[name]._replace(kind=field_type)
        for name, field_type in field_types.items()
    }
    raw_df = documents(spark, json.dumps({d.RENTED_AT: "31/01/2024", d.PRICE: "$2.99"}))
    assert tuple(cleaning.unify_documents(raw_df, fields).first()) == (
        1,
        datetime(2024, 1, 31),
        2.99,
    )


def test_parses_actor_lists(spark):
    cases = [
        (["B", "A", "A", ""], ["A", "A", "B"]),
        (
            [{"nombre_actor": "B"}, {"nombre_actor": "", "nombre": "A"}, {}, 3, None],
            ["A", "B"],
        ),
        (
            [{"nombre_actor": None, "nombre": "A"}, {"nombre_actor": 7, "nombre": "B"}],
            ["A"],
        ),
        ({"1": {"nombre": "B"}, "2": "A", "3": ["C"]}, ["A", "B"]),
        (["🎬", "￮", "a", "Z", "12"], ["12", "Z", "a", "￮", "🎬"]),
    ]
    assert_cleaned_values(
        spark, d.CAST, cases + [(value, []) for value in ("A, B", 7, None, [], {})]
    )


def test_preserves_titles_including_empty_strings(spark):
    texts = ["", " x ", "Acción", '{"$oid":"x"}', "null"]
    non_string_cases = [
        (1984, "1984"),
        (10**20, "1" + "0" * 20),
        ({"$oid": 'a"b'}, 'a"b'),
    ]
    assert_cleaned_values(
        spark, d.TITLE, [(text, text) for text in texts] + non_string_cases
    )


def test_audit_distinguishes_invalid_values_from_real_zeros(spark):
    values = 0, False, "0,00", "gratis", None
    raw_df = documents(spark, *[json.dumps({d.REVENUE: value}) for value in values])
    audit_df = cleaning.audit_field_sources(
        raw_df, {d.REVENUE: cleaning.RENTAL_FIELDS[d.REVENUE]}
    )
    assert [tuple(row.values()) for row in collect_records(audit_df, "origin")] == [
        (d.REVENUE, "default", 1, 0),
        (d.REVENUE, d.REVENUE, 4, 1),
    ]
