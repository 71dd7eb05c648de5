"""What counts as one JSON object. The damaged and oversized texts are made up for the tests."""

from rentalscope import domain as d
from rentalscope.operators.cleaning import unify_documents
from rentalscope.operators.requests import validate
from tests.support import column, documents, collect_records

# Valid JSON members that Spark's built-in parser rejects.
EDGE_CASE_MEMBERS = [
    f'"{"k" * 60_000}": 1',
    f'"notas": {"9" * 5000}',
    f'"notas": {"[" * 1100}{"]" * 1100}',
    f'"clasificacion": {"""{"a":[""" * 40_000}"]}}"{"]}" * 40_000}',
    '"cliente": {"nombre": "x", "z": 1, "z": 2}',
    '"clasificacion": {"a": 1, "a": 2}',
]
VALID_OBJECTS = [f' {{{member}, "ingreso": 2}}\n' for member in EDGE_CASE_MEMBERS]
INVALID_OBJECTS = [
    '{"ingreso":7}],"x":[0',
    '{"ingreso":7}],"complete":true} junk',
    '{"ingreso":7},{"_seal":0}]} junk',
    '{}],"items":[{},{"ingreso":7}',
    '{"ingreso":7},{"ingreso":7}',
    '{"ingreso":7} 1',
    '{"ingreso":NaN}',
    '[{"ingreso":7}]',
    "null",
    "",
    None,
    f'{{"notas": {"[" * 1100}1,{"]" * 1100}}}',
    f'{{"notas": {"[" * 1100}{"]" * 1099}}}',
    *[text.rstrip()[:-1] for text in VALID_OBJECTS],
]


def test_unify_documents_keeps_only_valid_json_objects(spark):
    rentals_df = unify_documents(documents(spark, *VALID_OBJECTS, *INVALID_OBJECTS))
    assert column(rentals_df, d.REVENUE) == [2] * len(VALID_OBJECTS)


def test_request_validation_accepts_only_valid_json_objects(spark):
    requests_df = documents(spark, *VALID_OBJECTS, *INVALID_OBJECTS).toDF(
        d.REQUEST_ID, "body"
    )
    rows = collect_records(validate(requests_df), d.REQUEST_ID)
    assert [row[d.REVENUE] for row in rows] == [2] * len(VALID_OBJECTS) + [None] * len(
        INVALID_OBJECTS
    )
    assert [row[d.REQUEST_RATING] for row in rows[:6]] == [
        "PG",
        "PG",
        "PG",
        None,
        "PG",
        None,
    ]


def test_parses_duplicate_keys_and_oversized_members(spark):
    cast_json = f'{{"1": "A", "1": "B", "{"k" * 60_000}": "é", "2": {"1" * 1200}}}'
    payload = f"""{{"pelicula_actores": {cast_json}, "id_cliente": {"7" * 1200}, "id_pelicula": 12,
        "ingreso": 1.5{"0" * 1200}, "duracion_alquiler": 9007199254740993,
        "genero": {"1" * 1200}}}"""
    (rental,) = collect_records(unify_documents(documents(spark, payload)))
    assert [
        rental[name] for name in (d.CAST, d.CUSTOMER, d.FILM, d.REVENUE, d.RENTAL_DAYS)
    ] == [
        ["B", "é"],
        "7" * 1200,
        "12",
        1.5,
        2**53 + 1,
    ]
    (request,) = collect_records(
        validate(documents(spark, payload).toDF(d.REQUEST_ID, "body"))
    )
    assert (request[d.REVENUE], request[d.REQUEST_GENRE]) == (1.5, None)
