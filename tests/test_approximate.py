"""Sketch-based jobs against exact answers computed by DuckDB on the same tables."""

from __future__ import annotations

from shoplake.jobs import analytics
from shoplake.jobs.reference_sql import reference_sql
from tests.compare import duckdb_result


def _silver_sql(body: str) -> str:
    return reference_sql("silver_events").rsplit("SELECT * FROM silver_events", 1)[0] + body


def test_approx_distinct_users_error_bounds(spark, sf001):
    exact = duckdb_result(
        _silver_sql(
            "SELECT ingest_date, product_id, count(DISTINCT user_id) AS n FROM silver_events "
            "WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL"
        ),
        sf001,
    )
    truth = {(r.ingest_date, r.product_id): r.n for r in exact.itertuples()}
    got = {(r.ingest_date, r.product_id): r.approx_users for r in analytics.approx_distinct_users(spark, sf001).collect()}
    assert set(got) == set(truth)
    for key, n in truth.items():
        if n <= 10:
            assert got[key] == n, key
        assert abs(got[key] - n) <= 0.05 * n, key


def test_approx_daily_active_users_error_bounds(spark, sf001):
    exact = duckdb_result(
        _silver_sql(
            ", u AS (SELECT DISTINCT ingest_date, user_id FROM silver_events WHERE user_id IS NOT NULL) "
            "SELECT d.ingest_date, (SELECT count(DISTINCT user_id) FROM u WHERE u.ingest_date = d.ingest_date) AS dau, "
            "(SELECT count(DISTINCT user_id) FROM u WHERE u.ingest_date BETWEEN d.ingest_date - 6 AND d.ingest_date) AS wau "
            "FROM (SELECT DISTINCT ingest_date FROM u) d"
        ),
        sf001,
    )
    got = {r.ingest_date: r for r in analytics.approx_daily_active_users(spark, sf001).collect()}
    assert len(got) == len(exact)
    for r in exact.itertuples():
        assert abs(got[r.ingest_date].dau - r.dau) <= 0.02 * r.dau
        assert abs(got[r.ingest_date].wau - r.wau) <= 0.02 * r.wau


def test_approx_order_value_quantiles_rank_error(spark, sf001):
    values = duckdb_result(
        _silver_sql(
            "SELECT e.ingest_date, p.category, e.order_value_usd AS v FROM silver_events e "
            "JOIN silver_products p ON p.ingest_date = e.ingest_date AND p.product_id = e.product_id "
            "WHERE e.event_type = 'purchase' AND e.order_value_usd IS NOT NULL"
        ),
        sf001,
    )
    groups: dict = {}
    for r in values.itertuples():
        groups.setdefault((r.ingest_date, r.category), []).append(r.v)
    got = analytics.approx_order_value_quantiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for row in got:
        vs = sorted(groups[(row.ingest_date, row.category)])
        n = len(vs)
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks, (row, q)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (row, q)


def test_heavy_hitters_bounds(spark, sf001):
    exact = duckdb_result(
        _silver_sql(
            "SELECT product_id, count(*) AS n FROM silver_events WHERE event_type = 'view' "
            "AND product_id IS NOT NULL GROUP BY ALL"
        ),
        sf001,
    )
    counts = dict(zip(exact.product_id, exact.n))
    total = sum(counts.values())
    got = {r.product_id: r.est_views for r in analytics.heavy_hitter_products(spark, sf001).collect()}
    for product, n in counts.items():
        if n >= 0.01 * total:
            assert product in got
        if n < 0.005 * total:
            assert product not in got
    for product, est in got.items():
        assert abs(est - counts[product]) <= 0.005 * total
