"""Check the columns, types and values of SQL-expressible corpus queries against reference SQL run in DuckDB."""

import duckdb
import pytest

from gripewatch.llm import queries, sql
from tests.compare import as_dicts, assert_same_rows
from tests.conftest import require_extract

REFERENCE_SQL = {
    queries.benchmark_decontamination: sql.BENCHMARK_OVERLAP,
    queries.exact_dedup: sql.EXACT_DUPLICATES,
    queries.substring_dedup: sql.REPEATED_PASSAGES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_result_matches_sql(spark, query):
    data_dir = require_extract("sf0.001")
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.execute(REFERENCE_SQL[query])
        columns = [column[0] for column in result.description]
        expected = [dict(zip(columns, row)) for row in result.fetchall()]
    assert_same_rows(as_dicts(query(spark, data_dir)), expected)
