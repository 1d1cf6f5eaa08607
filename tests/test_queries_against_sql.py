"""Check each built-in query against its reference SQL statement, where one is defined."""

import importlib
import pkgutil

import pytest

import termloom.queries
from tests.support import assert_matches_sql, data_folder

MODULES = [
    importlib.import_module(module.name)
    for module in pkgutil.iter_modules(termloom.queries.__path__, "termloom.queries.")
]
QUERIES_WITH_SQL = {
    name: (query, getattr(module, f"{name.upper()}_SQL"))
    for module in MODULES
    for name, query in vars(module).items()
    if callable(query) and hasattr(module, f"{name.upper()}_SQL")
}


def assert_query_matches_sql(spark, name, data_dir):
    query, reference_sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, data_dir), reference_sql, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, name):
    assert_query_matches_sql(spark, name, data_folder("sf0.001"))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases(spark, odd_folder, name):
    assert_query_matches_sql(spark, name, odd_folder)
