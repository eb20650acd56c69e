"""Every named query against its reference SQL, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from packwatch.plans import queries
from packwatch.plans.reference import available, reference_sql
from tests.compare import assert_same_bag

NAMES = [n for n in available() if hasattr(queries, n)]


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference(spark, duck, root, name):
    df = getattr(queries, name)(spark, root)
    assert_same_bag(df, duck, reference_sql(name))
