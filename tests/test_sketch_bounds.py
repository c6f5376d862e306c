"""Approximate reports stay within their stated bounds of the exact answer."""

import pytest

from cartpulse.functions.time import utc_day
from cartpulse.plans import feed_audits, hosts, logins, orders
from cartpulse.plans.logins import DUCK_TOKENS
from cartpulse.sources.tables import read_table
from tests.compare import duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_hitters(spark, request, which):
    data = request.getfixturevalue(which)
    got = {(r.day.isoformat(), r.productid): r.sells_estimate
           for r in feed_audits.approx_top_products(spark, data).collect()}
    exact = duck(data).sql(f"""
        WITH l AS (SELECT DISTINCT topic, partition, "offset", timestamp, {feed_audits.DUCK_FIELDS} AS f FROM order_feed),
        c AS (SELECT CAST(timezone('UTC', timestamp) AS DATE) AS d, f[2] AS p, count(*) AS n FROM l
              WHERE len(f) >= 2 GROUP BY 1, 2)
        SELECT CAST(d AS VARCHAR), p, n, sum(n) OVER (PARTITION BY d) FROM c""").fetchall()
    for day, product, n, total in exact:
        if n >= 0.01 * total:
            assert (day, product) in got
        if n < 0.005 * total:
            assert (day, product) not in got
        if (day, product) in got:
            assert abs(got[(day, product)] - n) <= 0.0025 * total


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_estimates_within_two_percent(spark, request, which):
    data = request.getfixturevalue(which)
    con = duck(data)
    buyers = {r.day.isoformat(): r for r in orders.approx_daily_buyers(spark, data).collect()}
    for day, exact, n_orders in con.sql("""SELECT CAST(strptime(order_date, '%Y%m%d')::DATE AS VARCHAR),
            count(DISTINCT user_name), count(DISTINCT order_id) FROM order_heads GROUP BY 1""").fetchall():
        assert abs(buyers[day].buyers_estimate - exact) <= 0.02 * exact
        assert buyers[day].orders == n_orders
    dau = {r.date: r.dau_estimate for r in logins.approx_daily_active_users(spark, data).collect()}
    for date, exact in con.sql(f"""WITH r AS (SELECT timestamp, {DUCK_TOKENS} AS t FROM app_feed WHERE topic = 'user_login')
            SELECT CAST(strftime(CAST(timezone('UTC', timestamp) AS DATE), '%Y%m%d') AS BIGINT), count(DISTINCT t[15])
            FROM r WHERE len(t) = 16 AND upper(t[9]) <> 'ERROR' AND upper(t[11]) = 'LOGIN' GROUP BY 1""").fetchall():
        assert abs(dau[date] - exact) <= 0.02 * exact


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_within_rank_error(spark, request, which):
    sf001 = request.getfixturevalue(which)
    values = hosts.cpu_values(read_table(spark, sf001, "host_feed")).withColumn("day", utc_day("timestamp"))
    grouped = {}
    for r in values.select("hostname", "day", "cpu").collect():
        grouped.setdefault((r.hostname, r.day), []).append(r.cpu)
    for r in hosts.approx_host_cpu_quantiles(spark, sf001).collect():
        vals = sorted(grouped[(r.hostname, r.day)])
        assert r.samples == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert v in vals
            rank = sum(1 for x in vals if x <= v)
            # the closest achievable rank, which is within 1% wherever any value is
            best = min(abs(sum(1 for x in vals if x <= w) / len(vals) - q) for w in vals)
            assert abs(rank / len(vals) - q) <= best + 1e-12
            if best <= 0.01:
                assert abs(rank / len(vals) - q) <= 0.01
