"""Every job whose result SQL can state is run on Spark and on DuckDB and compared."""

import pytest

from tests.compare import assert_same, duckdb_result
from tests.conftest import ODD, SMALL
from wardrobe.jobs import JOBS, REFERENCE_SQL


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("path", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, path):
    assert_same(JOBS[name](spark, path), duckdb_result(path, REFERENCE_SQL[name]))
