"""Every report with a plain-SQL statement matches DuckDB on the same files."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck, duck_rows, spark_rows
from staylens.catalog import REPORTS
from staylens.plans import reference_sql, reference_sql_names

# Reports whose SQL statement covers the library's own definition.
SQL_REPORTS = [n for n in reference_sql_names() if n in REPORTS]


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("name", SQL_REPORTS)
def test_report_matches_sql(spark, sf001, duck_sf001, name):
    assert_same_rows(spark_rows(REPORTS[name](spark, sf001)), duck_rows(duck_sf001, reference_sql(name)))


@pytest.mark.parametrize("name", SQL_REPORTS)
def test_report_matches_sql_on_odd_rows(spark, odd, duck_odd, name):
    assert_same_rows(spark_rows(REPORTS[name](spark, odd)), duck_rows(duck_odd, reference_sql(name)))


def test_every_sql_statement_has_a_report():
    assert set(reference_sql_names()) <= set(REPORTS)
