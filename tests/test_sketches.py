"""Approximate summaries stay within their stated error of the exact results."""

import os

import pytest

from retail_audit.plans import audit_jobs as A


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_top_values_bounds(spark, tables_root, folder):
    path = os.path.join(tables_root, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(tables_root.rstrip("/")), folder)
    approx = A.approx_top_values_job(spark, path).collect()
    exact = {r.value: r.n_rows for r in A.top_known_values_job(spark, path, n=10**9).collect()}
    total = sum(exact.values())
    assert [r.position for r in approx] == list(range(1, len(approx) + 1))
    assert all(abs(r.est_rows - exact[r.value]) <= 0.005 * total for r in approx)
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    must = {v for v, c in exact.items() if c > tenth + 0.01 * total}
    assert must <= {r.value for r in approx}
    assert approx[0].value == max(exact, key=lambda v: (exact[v], [-ord(ch) for ch in v]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_product_reach_bounds(spark, tables_root, folder):
    path = os.path.join(tables_root, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(tables_root.rstrip("/")), folder)
    approx = {r.sku: r for r in A.approx_product_reach_job(spark, path).collect()}
    exact = {r.sku: r for r in A.product_stats_job(spark, path).collect()}
    assert set(approx) == set(exact)
    for sku, e in exact.items():
        a = approx[sku]
        assert a.n_occurrences == e.n_occurrences
        for est, true in ((a.est_users, e.n_users), (a.est_stores, e.n_stores)):
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)
