"""The reference comparison on the small tables with NULLs, repeated rows and
repeated keys."""

from __future__ import annotations

import pytest

from packwatch.plans import queries
from packwatch.plans.reference import available, reference_sql
from tests.compare import assert_same_bag
from tests.conftest import TABLES, data_root

NAMES = [n for n in available() if hasattr(queries, n)]


@pytest.fixture(scope="module")
def odd_duck():
    import duckdb

    con = duckdb.connect()
    root = data_root("odd")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables_match_reference(spark, odd_duck, name):
    df = getattr(queries, name)(spark, data_root("odd"))
    assert_same_bag(df, odd_duck, reference_sql(name))
