"""Parity tests between Spark queries and their DuckDB reference SQL, where it exists."""

import pytest

from rentalscope.queries import (
    cleaning,
    cleaning_sql,
    encoding,
    encoding_sql,
    features,
    features_sql,
    reports,
    reports_sql,
    serving,
    serving_sql,
    statistics,
    statistics_sql,
)
from tests.support import assert_same_rows, get_public_functions, run_sql

SQL_MODULES = {
    cleaning: cleaning_sql,
    features: features_sql,
    encoding: encoding_sql,
    statistics: statistics_sql,
    reports: reports_sql,
    serving: serving_sql,
}
SQL_BY_QUERY = {
    query: getattr(sql_module, name.upper())
    for module, sql_module in SQL_MODULES.items()
    for name, query in get_public_functions(module).items()
    if hasattr(sql_module, name.upper())
}

# Together, these cover every join and global sort that has a separate code path for large tables.
QUERIES_WITH_LARGE_PATHS = [
    cleaning.film_catalog,
    features.base_dataset,
    features.encode_entity_codes,
    statistics.box_stats,
    reports.customer_value,
    serving.fill_form_requests,
    serving.request_drift,
]
WIDEST_QUERIES = [
    cleaning.unify_rental_sources,
    cleaning.field_source_audit,
    encoding.model_dataset,
    serving.film_profiles,
    serving.prepare_request_features,
]


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_matches_sql_on_edge_case_data(spark, odd_dir, query):
    assert_same_rows(query(spark, odd_dir), run_sql(odd_dir, SQL_BY_QUERY[query]))


@pytest.mark.parametrize("query", QUERIES_WITH_LARGE_PATHS, ids=name_of)
def test_matches_sql_on_large_table_code_paths(spark, as_if_large, odd_dir, query):
    assert_same_rows(query(spark, odd_dir), run_sql(odd_dir, SQL_BY_QUERY[query]))


@pytest.mark.parametrize("query", WIDEST_QUERIES, ids=name_of)
def test_matches_sql_on_typical_data(spark, medium_dir, query):
    assert_same_rows(query(spark, medium_dir), run_sql(medium_dir, SQL_BY_QUERY[query]))
