"""Approximate operators against exact counts, within their stated error bounds."""

from __future__ import annotations

from runledger import entrypoints as ep


def test_distinct_customers_error_bounds(spark, folder, duck):
    exact = dict(
        duck.execute(
            "SELECT sale_date, count(DISTINCT customer_id) FROM bronze_sales "
            "WHERE sale_date IS NOT NULL GROUP BY sale_date"
        ).fetchall()
    )
    rows = dict(
        duck.execute("SELECT sale_date, count(*) FROM bronze_sales WHERE sale_date IS NOT NULL GROUP BY 1").fetchall()
    )
    result = ep.approx_distinct_customers_daily(spark, folder).collect()
    assert {r.sale_date for r in result} == set(exact)
    errors = []
    for r in result:
        true = exact[r.sale_date]
        assert r.rows == rows[r.sale_date]
        if true <= 100:
            assert r.customers_estimate == true
        err = abs(r.customers_estimate - true) / max(true, 1)
        assert err <= 0.15
        errors.append(err)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_run_size_quantiles_rank_bounds(spark, folder, duck):
    sizes = sorted(n for (n,) in duck.execute("SELECT count(*) FROM bronze_sales GROUP BY run_id").fetchall())
    n = len(sizes)
    result = ep.approx_run_size_quantiles(spark, folder).collect()
    assert sorted(r.quantile for r in result) == [0.01, 0.1, 0.5, 0.9, 0.99]
    share = sum(s < 100 for s in sizes) / n
    for r in result:
        ranks = [i + 1 for i, s in enumerate(sizes) if s == r.value]
        assert ranks, r
        target = r.quantile * n
        assert any(abs(rank - target) <= 0.01 * n + 1 for rank in ranks)
        assert abs(r.below_100_share - share) < 1e-12
