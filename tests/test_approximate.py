"""Approximate aggregates stay within their stated rank error of the exact answer."""

from __future__ import annotations

import math

from packwatch.operators import fleet as Fl
from packwatch.plans import queries


def _rank_ok(values, got, target_rank, tolerance):
    ordered = sorted(values)
    ranks = [i + 1 for i, v in enumerate(ordered) if abs(v - got) <= 1e-9]
    return any(abs(r - target_rank) <= tolerance for r in ranks)


def test_approx_quantiles_are_group_values(spark, root):
    history = queries._soc_history(spark, root)
    rows = Fl.approx_fleet_drift_quantiles(history).collect()
    groups = {}
    for r in history.distinct().collect():
        vals = [v for v in (r.delta_soc or []) if v is not None]
        if vals:
            groups.setdefault((r.date[:7], r.car_type), []).append(max(vals))
    for r in rows:
        values = groups[(r.month, r.car_type)]
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, got, math.ceil(q * len(values)), max(1, 0.01 * len(values)))
