"""Tests for the corpus queries against their reference SQL on the sample warehouse."""

import duckdb
import pytest

from cohortwatch.llm import queries, queries_sql
from tests.llm.corpus import canonicalize_rows

STATEMENTS = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.repeated_passages: queries_sql.WORDS_OUTSIDE_REPEATS,
    queries.nearest_vectors: queries_sql.HIGHEST_INNER_PRODUCTS,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample, query):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "embeddings"):
            conn.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = conn.sql(STATEMENTS[query])
        actual = query(spark, sample)
        assert actual.columns == expected.columns
        assert canonicalize_rows(actual.collect()) == canonicalize_rows(
            expected.fetchall()
        )
