"""Each report with a DuckDB statement returns exactly the rows the statement does."""

from __future__ import annotations

import pytest
from conftest import data_dir, duckdb_rows, spark_rows

from proxiloc.plans import batch, reference_sql, reference_sql_names

NAMES = reference_sql_names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_statement(spark, name, folder):
    where = data_dir(folder)
    got = spark_rows(getattr(batch, name)(spark, where))
    expected = duckdb_rows(reference_sql(name), where)
    assert got == expected
    assert sum(expected.values()) > 0


def test_every_statement_has_a_report():
    for name in NAMES:
        assert callable(getattr(batch, name))
