"""Test corpus queries that have a SQL equivalent against DuckDB."""

import duckdb
import pytest

from spokeflow.llm import queries
from spokeflow.sql_text import get_query_sql
from tests.compare import assert_rows, to_sorted_rows


@pytest.mark.parametrize("query", [queries.exact_top_scores, queries.archived_pages])
def test_query_matches_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{sample_dir}/{table_name}.parquet'"
            )
        expected = connection.sql(get_query_sql(query)).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, to_sorted_rows(expected))
