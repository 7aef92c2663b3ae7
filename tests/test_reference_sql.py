"""Every report with reference SQL returns what the SQL returns, on clean and on odd tables."""

import pytest

from loadwarden.plans import reports
from loadwarden.plans import sql as reference_sql
from tests.compare import compare, duckdb_result, spark_rows

REPORTS = sorted(reference_sql.all_statements())


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_report_matches_reference_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    job = getattr(reports, name)
    spark_cols, spark_data = spark_rows(job(spark, tables))
    duck_cols, duck_data = duckdb_result(tables, reference_sql.statement(name))
    assert compare(spark_cols, spark_data, duck_cols, duck_data) == []


def test_inspect_residuals_order(spark, small):
    rows = reports.inspect_residuals(spark, small).collect()
    deltas = [r["predict_delta"] for r in rows]
    nans = [d for d in deltas if d is not None and d != d]
    numbers = [d for d in deltas if d is not None and d == d]
    nulls = [d for d in deltas if d is None]
    assert deltas == nans + numbers + nulls
    assert numbers == sorted(numbers, reverse=True)
