"""Reports checked row for row against DuckDB SQL over the same tables."""

import pytest

from eventfunnel.plans import catalog
from eventfunnel.plans.oracles import oracle_queries
from tests.compare import diff, duck, duck_rows, spark_rows

CHECKED = sorted(oracle_queries())


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.mark.parametrize("name", CHECKED)
def test_report_matches_sql(spark, sf01, con, name):
    got = spark_rows(getattr(catalog, name)(spark, sf01))
    want = duck_rows(con, oracle_queries()[name])
    assert got == want, diff(got, want)
