"""Test each query against its reference SQL statement, where one exists."""

import pytest

from munipanel.queries import named_queries
from munipanel.queries.statements import SQL_FOLDER, load_statement
from tests.compare import assert_matches_sql, check_in_parallel

QUERIES_WITH_SQL = {
    name: name for name in named_queries() if (SQL_FOLDER / f"{name}.sql").exists()
}
QUERIES_WITH_SQL["feature_table_rebuild_and_extract"] = "feature_table_full_rebuild"


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, small_dir, awkward_dir, empty_dir, name):
    query = named_queries()[name]
    sql = load_statement(QUERIES_WITH_SQL[name])

    def check_dataset(data_dir):
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    check_in_parallel(check_dataset, [small_dir, awkward_dir, empty_dir])
