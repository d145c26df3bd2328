import pytest

from flagfall.plans.catalog import named_queries, get_reference_sql
from tests.sql_oracle import assert_matches_sql

WITH_SQL = {
    name: query for name, query in named_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("query", WITH_SQL.values(), ids=WITH_SQL)
def test_query_matches_reference_sql(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), get_reference_sql(query), awkward_dir)
