"""Report, profile and request queries checked against hand-computed results."""

import json
from datetime import datetime

import pytest

from rentalscope import domain as d
from rentalscope.plans.serving import DocumentListings
from rentalscope.queries import features, reports, serving
from rentalscope.sources import tables
from tests.support import collect_records, write_table

FRIDAY = datetime(2023, 5, 26)
MONDAY = datetime(2023, 5, 29)
NEXT_YEAR = datetime(2024, 6, 3)

RENTAL_COLUMNS = (
    d.CUSTOMER_ID,
    "cliente_nombre_completo",
    d.TITLE,
    d.GENRE,
    d.REVENUE,
    d.RENTED_AT,
)
RENTALS = [
    (1, "Ana", "F1", "Drama", 1.0, FRIDAY),
    (1, "Ana", "F1", "Drama", 1.0, FRIDAY),
    (2, "Ana", "F2", "Drama", 8.0, MONDAY),
    (None, "Ana", "F3", "Acción", 2.0, None),
    (3, "Bo", "F1", "Drama", 4.0, NEXT_YEAR),
    (4, "Cy", "F4", "Acción", 4.0, MONDAY),
]
JSON_BODIES = ['{"ingreso": 4}', '{"ingreso": 9}', "[]", '{"ingreso": "x"}', None]


def make_film(title, *actors):
    return {
        "titulo": title,
        "duracion": 90,
        "actores": [{"nombre_actor": a} for a in actors],
    }


NESTED_RENTALS = [
    {d.FILM_ID: 7, d.CUSTOMER_ID: 1, "pelicula": make_film("Zulu", "X", "Y", "Y")},
    {
        d.FILM_ID: 7,
        d.CUSTOMER_ID: 1,
        "pelicula": make_film("Later", "X"),
        "categoria": {"nombre": "A"},
    },
    {d.FILM_ID: 8, d.CUSTOMER_ID: 2, "cliente": {"nombre_completo": "Bo"}},
    {
        d.CUSTOMER_ID: 1,
        "cliente": {"nombre_completo": "Too late"},
        "pelicula": make_film("No id", "X"),
    },
]
ACTORS_AS_MAP = {"1": {"nombre_actor": "X"}, "2": {"nombre": "ignored"}, "3": "Y"}
DOCUMENTS = [
    {
        "pelicula": {
            d.FILM_ID: 7,
            "titulo": 300,
            "duracion": "90.5",
            "actores": ACTORS_AS_MAP,
        }
        | {"precio_renta": "$1", "cantidad_actores": False},
        "cliente": {d.CUSTOMER_ID: {"$oid": "65af"}},
    },
    {
        "pelicula": {
            d.FILM_ID: {"$numberLong": "7"},
            "titulo": "Later",
            "actores": ["X", "X"],
        }
    },
    {"pelicula": {d.FILM_ID: "10", "titulo": "300"}, "categoria": {"nombre": "Drama"}},
    {d.FILM_ID: 8, "dimensiones": {"cliente": {d.CUSTOMER_ID: 9}}},
    ["not an object"],
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("by_hand")
    write_table(
        tables.RENTALS,
        folder,
        [dict(zip(RENTAL_COLUMNS, row, strict=True)) for row in RENTALS],
    )
    write_table(tables.SCORE_REQUESTS, folder, [{"body": body} for body in JSON_BODIES])
    write_table(tables.NESTED_RENTALS, folder, NESTED_RENTALS)
    forms = [
        {d.FILM_ID: 7, d.CUSTOMER_ID: 1, d.REVENUE: 3.0},
        {d.FILM_ID: 99, d.RENTAL_DAYS: 2},
    ]
    write_table(tables.FORM_REQUESTS, folder, forms)
    docs = [{"doc": json.dumps(document)} for document in DOCUMENTS]
    write_table(tables.RENTAL_DOCS, folder, [*docs, {d.RENTAL_ID: 1, **docs[0]}])
    return str(folder)


@pytest.fixture
def rows_of(spark, data_dir):
    return lambda query: sorted(
        tuple(row.values()) for row in collect_records(query(spark, data_dir))
    )


def test_revenue_by_period(rows_of):
    rows = rows_of(reports.revenue_by_period)
    assert [row for row in rows if row[0] in ("all", "month")] == [
        ("all", "all", 6, 20),
        ("month", "2005-01", 1, 2),
        ("month", "2023-05", 4, 14),
        ("month", "2024-06", 1, 4),
    ]
    assert len(rows) == 11 and {
        ("day", "2023-05-29", 2, 12),
        ("year", "2023", 4, 14),
    } < set(rows)


def test_genre_profitability(rows_of):
    # The top quartile begins at 3.5 for Acción and at 5 for Drama, which only Ana prefers.
    assert rows_of(reports.genre_profitability) == [
        ("Acción", 2, 6, 0.3, 1, 0, 0),
        ("Drama", 4, 14, 0.7, 1, 1, 8),
    ]


def test_customer_value(rows_of):
    expected = [("Ana", 4, 1, 0, 12, 1), ("Bo", 1, 0, 0, 4, 2), ("Cy", 1, 1, 0, 4, 2)]
    assert rows_of(reports.customer_value) == expected


def test_rental_seasonality(rows_of):
    rows = rows_of(reports.rental_seasonality)
    assert len(rows) == 24 and rows[0] == ("Acción", 1, 0, 0, None)
    expected = [
        ("Acción", 5, 1, 12, 0),
        ("Drama", 5, 3, 9, 2 / 3),
        ("Drama", 6, 1, 3, 0),
    ]
    assert [row for row in rows if row[2]] == expected


def test_name_collisions_and_duplicate_rentals(rows_of):
    assert rows_of(reports.namesake_keys) == [("cliente", "Ana", 2, 4, 2)]
    assert rows_of(reports.double_entries) == [(1, 2, "Ana", "F1", FRIDAY, 2, 1)]


def test_balanced_tier_edges(rows_of):
    assert rows_of(features.balanced_tier_edges) == [
        (d.CUSTOMER_RENTALS, 1, 4, 2, 4, 0),
        (d.FILM_RENTALS, 1, 3, 3, 3, 0),
    ]


def test_request_drift_and_rejections(rows_of):
    # Revenue is <= 2 for half of the rentals and none of the requests; 9 exceeds the rental maximum.
    assert (d.REVENUE, 6, 2, pytest.approx(0.5), 0.5) in rows_of(serving.request_drift)
    assert rows_of(serving.request_rejections) == [
        ("The body is not a JSON object.", 2, 3),
        ("ingreso is not a finite number.", 1, 4),
    ]


def test_film_and_customer_profiles(rows_of):
    # X appears three times and Y twice, so the first film's mean cast popularity is 7 / 3.
    assert rows_of(serving.film_profiles) == [
        (7, "Zulu", 90, "PG", 2.99, 19.99, 5, "Comedia", 2.33, 2),
        (8, "", 120, "PG", 2.99, 19.99, 5, "Comedia", 0, 1),
    ]
    assert rows_of(serving.customer_profiles) == [
        (1, "Cliente 1", 3, 2),
        (2, "Bo", 1, 1),
    ]
    assert [row[:5] for row in rows_of(serving.publish_profiles)] == [
        ("clientes", 1, 2, "Cliente 1", 3),
        ("clientes", 2, 1, "Bo", 1),
        ("peliculas", 7, 2, "Zulu", 2),
        ("peliculas", 8, 1, "", 1),
    ]


def test_forms_are_filled_from_profiles_or_defaults(spark, data_dir):
    matched_values = {d.REVENUE: 3, d.LENGTH: 90, d.CAST_POPULARITY: 2.33}
    matched_values |= {d.FILM_RENTALS: 2, d.CUSTOMER_RENTALS: 3, d.GENRE_VARIETY: 2}
    assert collect_records(
        serving.fill_form_requests(spark, data_dir), d.REQUEST_ID
    ) == [
        {d.REQUEST_ID: request_id, "film_found": found, "customer_found": found}
        | d.REQUEST_DEFAULTS
        | overrides
        for request_id, found, overrides in [
            (1, True, matched_values),
            (2, False, {d.RENTAL_DAYS: 2}),
        ]
    ]


def test_profiles_from_raw_documents(rows_of):
    assert rows_of(serving.publish_document_profiles) == [
        ("clientes", "65af", 1, "Cliente 65af", 1, *[None] * 7, 1),
        ("peliculas", "10", 1, "300", 1, 120, "PG", 2.99, 19.99, 5, "Drama", 0, None),
        ("peliculas", "7", 2, "300", 2, 90.5, "PG", 2.99, 19.99, 0, "Comedia", 2, None),
    ]


def test_forms_are_filled_from_published_document_profiles(
    spark, data_dir, tmp_path, caplog
):
    store = DocumentListings(spark, str(tmp_path))
    with caplog.at_level("INFO", "rentalscope"):
        assert store.publish(tables.RENTAL_DOCS.location(data_dir))
    assert "2 films and 1 customers" in caplog.text
    filled_df = store.current().fill_forms(tables.FORM_REQUESTS.load(spark, data_dir))
    form, _ = collect_records(filled_df, d.REQUEST_ID)
    assert (form["film_found"], form["customer_found"], form[d.LENGTH]) == (
        True,
        False,
        90.5,
    )


def test_documents_without_subdocuments_produce_empty_listings(spark, tmp_path):
    write_table(tables.RENTAL_DOCS, tmp_path, [{"doc": '{"ingreso": 1}'}])
    assert serving.publish_document_profiles(spark, str(tmp_path)).isEmpty()
