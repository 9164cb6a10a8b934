"""Every query that SQL can state returns what DuckDB computes from that statement."""

import pytest

from pricesift.plans.catalogue import QUERIES
from pricesift.plans.statements import list_sql_queries, render_sql
from tests.helpers import assert_same_rows, run_sql

# Two engines add the terms of a mean in different orders.
SUM_TOLERANCE = 1e-10


@pytest.mark.parametrize("query", [QUERIES[name] for name in list_sql_queries()])
def test_query_agrees_with_its_statement(result_on, data, query):
    expected = run_sql(data, render_sql(query.__name__))
    assert expected
    assert_same_rows(result_on(data), expected, SUM_TOLERANCE)
