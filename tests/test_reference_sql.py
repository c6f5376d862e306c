"""Every query that has reference SQL beside it equals that SQL in DuckDB,
on the sf0.01 tables and on the small tables with nulls and repeats."""

import importlib

import pytest

from tests.compare import assert_same, duck

MODULES = ["cartpulse.plans.daily_reports", "cartpulse.plans.orders", "cartpulse.plans.logins",
           "cartpulse.plans.hosts", "cartpulse.plans.feed_audits", "cartpulse.plans.baskets",
           "cartpulse.plans.store_merge", "cartpulse.plans.landing", "cartpulse.plans.profiles", "cartpulse.plans.series", "cartpulse.streaming.jobs",
           "cartpulse.streaming.documents", "cartpulse.streaming.clients",
           "cartpulse.streaming.corrections", "cartpulse.plans.health", "cartpulse.plans.day_curve",
           "cartpulse.plans.channels", "cartpulse.plans.feed_landing"]


def _cases():
    cases = []
    for module_name in MODULES:
        try:
            module = importlib.import_module(module_name)
        except ModuleNotFoundError:
            continue
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if getattr(getattr(module, name, None), "__module__", None) == module_name:
                    cases.append(pytest.param(module_name, name, id=name))
    return cases


CASES = _cases()


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("module_name,name", CASES)
def test_sf001(spark, sf001, duck_sf001, module_name, name):
    module = importlib.import_module(module_name)
    assert_same(getattr(module, name)(spark, sf001), duck_sf001, getattr(module, name.upper() + "_SQL"))


@pytest.mark.parametrize("module_name,name", CASES)
def test_odd_rows(spark, odd, duck_odd, module_name, name):
    module = importlib.import_module(module_name)
    assert_same(getattr(module, name)(spark, odd), duck_odd, getattr(module, name.upper() + "_SQL"))


def test_registered_cases_cover_the_jobs():
    assert len(CASES) >= 60
