"""Every query with a reference SQL file returns exactly what its SQL states."""

from __future__ import annotations

import pytest

from cartwheel import jobs
from cartwheel.operators import reference_sql
from tests.compare import diff, duckdb_rows, normalise, spark_rows

NAMES = reference_sql.available()


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, name, table_set):
    tables_dir = f"{data_dir}/{table_set}"
    sql_columns, expected = duckdb_rows(tables_dir, reference_sql.load(name))
    columns, actual = spark_rows(getattr(jobs, name)(spark, tables_dir))
    assert columns == sql_columns
    want, got = normalise(expected), normalise(actual)
    assert want == got, diff(want, got)
