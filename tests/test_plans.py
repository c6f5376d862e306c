"""Physical plan properties that matter at scale."""

import importlib
import inspect

import pytest

MODULES = ["cartpulse.plans.daily_reports", "cartpulse.plans.orders", "cartpulse.plans.logins",
           "cartpulse.plans.hosts", "cartpulse.plans.feed_audits", "cartpulse.plans.series",
           "cartpulse.plans.forecast", "cartpulse.plans.channels", "cartpulse.plans.day_curve", "cartpulse.plans.returning"]
# Jobs that write tables or fit models before returning their result.
SIDE_EFFECTS = {"landed_days", "landing_catalog_load", "daily_report_documents", "nightly_report_run", "nightly_reports", "publish_nightly", "host_cpu_anomalies",
                "order_volume_forecast"}


def _jobs():
    out = []
    for name in MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if (inspect.isfunction(fn) and fn.__module__ == name and not attr.startswith("_")
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
                    and attr not in SIDE_EFFECTS and len(inspect.signature(fn).parameters) == 2):
                out.append(pytest.param(fn, id=attr))
    return out


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", _jobs())
def test_no_row_at_a_time_python_or_cross_joins(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if job.__name__ != "live_top_products_series":
        assert "FlatMapGroupsInPandas" not in plan


def test_top_k_limits_before_the_shuffle(spark, sf001):
    from cartpulse.plans import daily_reports
    from cartpulse.sources.tables import read_table
    assert "WindowGroupLimit" in _plan(daily_reports.top_products_per_day(read_table(spark, sf001, "order_units")))


def test_price_lookup_is_broadcast(spark, sf001):
    from cartpulse.plans import orders
    assert "BroadcastHashJoin" in _plan(orders.average_order_value_by_client(spark, sf001))


def test_price_lookup_shuffles_beyond_the_limit(spark, sf001):
    from cartpulse.operators.joins import price_lookup, with_price
    from cartpulse.sources.tables import read_table
    lines = read_table(spark, sf001, "order_units")
    joined = with_price(lines, price_lookup(read_table(spark, sf001, "product_prices"), max_rows=10))
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in plan.lower()


def test_week_over_week_reads_two_weeks(spark, sf001):
    from cartpulse.plans import orders
    plan = _plan(orders.product_week_over_week(spark, sf001))
    assert "Subquery" in plan or "subquery" in plan


def test_live_orders_join_a_broadcast_price_snapshot(spark, sf001):
    from cartpulse.sources.tables import read_table
    from cartpulse.streaming.jobs import order_intervals, price_snapshot
    from pyspark.sql import functions as F
    lookup = price_snapshot(read_table(spark, sf001, "product_prices"))
    plan = order_intervals(read_table(spark, sf001, "order_feed").withColumn("day", F.lit(0)), lookup)
    assert "broadcast" in plan._jdf.queryExecution().analyzed().toString().lower()
