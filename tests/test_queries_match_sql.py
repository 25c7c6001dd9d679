"""Check that every catalog query returns its declared columns and matches its reference SQL, if it has any."""

import pytest

from tests import awkward_dataset
from tests.helpers import assert_declared_columns, assert_rows, rows
from threadloom.plans.catalog import all_queries, get_reference_sql


@pytest.mark.parametrize(
    "query", [query for query in all_queries().values() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(spark, data_dir, duck, query):
    result_df = query(spark, data_dir)
    expected = duck.sql(get_reference_sql(query)).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_declared_columns(query, result_df)
    assert_rows(result_df, rows(expected))


@pytest.mark.parametrize(
    "query", [query for query in all_queries().values() if not get_reference_sql(query)]
)
def test_query_without_reference_sql_returns_declared_columns(spark, tmp_path, query):
    assert_declared_columns(
        query, query(spark, awkward_dataset.write(tmp_path, empty=True))
    )
