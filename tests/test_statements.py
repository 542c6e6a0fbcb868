"""Check that each job with a SQL statement returns the same columns, types and rows as that statement in DuckDB."""

import pytest

from searchlake.jobs import JOBS
from searchlake.statements import PACKAGE_FOLDER, build_statement
from tests.support import assert_matches_sql

JOBS_WITH_SQL = sorted(
    file.stem for file in PACKAGE_FOLDER.glob("*/sql/*.sql") if file.stem in JOBS
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_statement(spark, tables, name):
    assert_matches_sql(JOBS[name](spark, tables), build_statement(name), tables)
