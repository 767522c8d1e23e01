"""Check corpus queries against their SQL definitions, where one exists."""

import pytest

from offerhouse.catalog import discover_queries
from offerhouse.definitions import DEFINITION_NAMES, load_definition
from offerhouse.llm import queries
from tests.comparing import assert_matches_sql

QUERIES = discover_queries(queries)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in DEFINITION_NAMES])
def test_query_matches_sql_definition(spark, sample_export, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_export), sample_export, load_definition(name)
    )
