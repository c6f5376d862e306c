"""Line parsers on hand-written lines (all values are made up for the test)."""

import datetime as dt

from cartpulse.operators.parsing import (filter_successful_logins, filter_successful_registrations,
                                         parse_host_metrics, parse_login_log, parse_order_lines,
                                         parse_registration_log)

TS = dt.datetime(2024, 1, 1, 0, 0, 7)
LOGIN = "2024-01-01 00:00:07,179 - app.py[line:42] {level} action:{action} result:ok user:u8 end{extra}"
REGISTER = "2024-01-01 00:00:07,179 - app.py[line:42] INFO action:register result:ok user:u8 via:web"


def _feed(spark, values, key=None):
    rows = [(key, v, "t", 0, i, TS) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key string, value string, topic string, partition int, "
                                       "offset bigint, timestamp timestamp")


def test_login_lines(spark):
    values = [LOGIN.format(level="INFO", action="login", extra=""),
              LOGIN.format(level="WARN", action="login", extra=""),
              LOGIN.format(level="INFO", action="LOGIN", extra=""),
              LOGIN.format(level="error", action="login", extra=""),
              LOGIN.format(level="INFO", action="logout", extra=""),
              LOGIN.format(level="INFO", action="login", extra=" more")]
    parsed = parse_login_log(_feed(spark, values))
    assert sorted(r.offset for r in parsed.collect()) == [0, 1, 2, 3, 4]
    ok = filter_successful_logins(parsed).collect()
    assert sorted(r.offset for r in ok) == [0, 1, 2]
    assert {r.user_name for r in ok} == {"u8"}


def test_registration_lines(spark):
    parsed = parse_registration_log(_feed(spark, [REGISTER, REGISTER + " x", REGISTER.replace("INFO", "ERROR")]))
    assert sorted(r.offset for r in parsed.collect()) == [0, 2]
    assert [r.offset for r in filter_successful_registrations(parsed).collect()] == [0]


def test_order_lines(spark):
    df = _feed(spark, ["7,42,1,extra", "7,42", "7,42,", "", "7, 42,3", "a,,b"])
    three = {r.offset: (r.order_id, r.product_id, r.add_to_cart_order) for r in parse_order_lines(df, 3).collect()}
    assert three == {0: ("7", "42", "1"), 4: ("7", " 42", "3"), 5: ("a", "", "b")}
    two = {r.offset for r in parse_order_lines(df, 2).collect()}
    assert two == {0, 1, 2, 4, 5}


def test_host_lines(spark):
    values = ["10:00:01 AM  all 12.5 0 0 0 0 0",
              "10:00:01 AM 100 300 75 0 0 0 0 0 0 0",
              "10:00:01 AM 9 4 5 x x",
              "10:00:01 AM 9 x 5 0 0",
              "10:00:01 AM eth0 8 9 1.5 2.5 0 0 0",
              "10:00:01 AM all inf 0 0 0 0 0",
              "10:00:01 AM  CPU %user %nice %system %iowait %steal %idle"]
    rows = {r.offset: r for r in parse_host_metrics(_feed(spark, values, key="h1")).collect()}
    assert set(rows) == {0, 1, 2, 4}
    assert rows[0].family == "cpu" and rows[0].cpu_percent == 12.5 and rows[0].hostname == "h1"
    assert (rows[1].free_memory, rows[1].used_memory, rows[1].memory_percent) == (100.0, 300.0, 75.0)
    assert (rows[2].tps, rows[2].rtps, rows[2].wtps) == (9.0, 4.0, 5.0)
    assert (rows[4].rxpck, rows[4].rxkb, rows[4].txkb) == (8.0, 1.5, 2.5)
    assert rows[0].free_memory is None and rows[4].cpu_percent is None
