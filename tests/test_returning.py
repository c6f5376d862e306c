"""Return chances against who came back in a held-out week."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartpulse.functions.time import utc_day
from cartpulse.operators.parsing import filter_successful_logins
from cartpulse.plans.returning import return_scores, user_return_scores
from cartpulse.sources.tables import read_table


def test_better_than_one_chance_for_all(spark, sf001):
    log = read_table(spark, sf001, "login_log").withColumn("day", utc_day("login_ts"))
    good = filter_successful_logins(log)
    last = good.agg(F.max("day")).first()[0]
    days = {}
    for row in good.select("user_name", "day").distinct().collect():
        days.setdefault(row.user_name, set()).add((last - row.day).days)
    came = lambda user, old: float(any(old - 7 <= age < old for age in days[user]))
    known = [u for u, ages in days.items() if u is not None and max(ages) >= 14]
    constant = sum(came(u, 14) for u in known) / len(known)
    scores = return_scores(log.where(F.col("day") <= F.lit(last - dt.timedelta(days=7)))).collect()
    error = lambda guess: sum((guess(r) - came(r.user_name, 7)) ** 2 for r in scores) / len(scores)
    assert error(lambda r: r.return_chance) <= 0.9 * error(lambda r: constant)


def test_repeats_and_order_play_no_part(spark, odd):
    log = read_table(spark, odd, "login_log")
    once = {r.user_name: r for r in user_return_scores(spark, odd).collect()}
    twice = {r.user_name: r for r in return_scores(log.unionAll(log).orderBy(F.desc("login_ts"))).collect()}
    assert once.keys() == twice.keys() and None not in once
    for user, row in once.items():
        assert 0 <= row.return_chance <= 1
        assert twice[user].last_login == row.last_login
        assert twice[user].return_chance == pytest.approx(row.return_chance, abs=1e-12)


def test_only_successful_logins_count(spark):
    at = dt.datetime(2026, 3, 1, 12)
    rows = [(at, "a", "INFO", "LOGIN"), (at, "b", "error", "LOGIN"), (at, "c", "INFO", "LOGOUT"), (at, None, "INFO", "LOGIN"),
            (at - dt.timedelta(days=9), "d", "WARN", "login")]
    log = spark.createDataFrame(rows, "login_ts timestamp, user_name string, log_level string, action string")
    found = {r.user_name: r.return_chance for r in return_scores(log).collect()}
    assert found.keys() == {"a", "d"} and found["a"] > found["d"]
    assert return_scores(log.limit(0)).count() == 0
