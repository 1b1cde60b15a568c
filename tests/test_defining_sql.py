"""Check that every query with a reference SQL statement returns the same result as that statement."""

import pytest

from nightledger.catalogue import get_all_queries
from nightledger.definitions import get_query_sql
from tests.support import assert_rows_equal, expected_table

QUERIES_WITH_SQL = [
    pytest.param(query, id=name, marks=pytest.mark.query(name))
    for name, query in get_all_queries().items()
    if get_query_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result, folder, query):
    assert_rows_equal(result, expected_table(query, folder))
