"""Bag comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

DIGITS = 6


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        r = round(value, DIGITS)
        return 0.0 if r == 0 else r
    if isinstance(value, int):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple((k, norm(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, norm(v)) for k, v in value.asDict().items())
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    try:
        return float(value)
    except (TypeError, ValueError):
        return value


def rows_of_spark(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_bag(spark_df, con, sql, columns=None):
    got = rows_of_spark(spark_df)
    cols = columns or spark_df.columns
    want = rows_of_duck(con, f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql}) q")
    gc, wc = Counter(got), Counter(want)
    if gc != wc:
        extra = list((gc - wc).elements())[:5]
        missing = list((wc - gc).elements())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nonly in spark: {extra}\nonly in reference: {missing}"
        )
