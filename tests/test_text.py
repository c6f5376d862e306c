"""Tokenizers against a brute-force model of the splitting rule."""

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartpulse.functions.text import blank_tokens, comma_fields, finite_number, log_tokens


def model_split(s: str, d: str) -> list[str]:
    """Split at ``d``, drop trailing empty pieces; '' gives ['']."""
    if s == "":
        return [""]
    parts = s.split(d)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_tokens(s: str) -> list[str]:
    return [c for p in model_split(s, ",") for w in model_split(p, " ") for c in model_split(w, ":")]


def _spark_tokens(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    rows = df.select("i", log_tokens("value").alias("t"), comma_fields("value").alias("f")).collect()
    return {r.i: (list(r.t), list(r.f)) for r in rows}


def test_examples(spark):
    cases = {"a: b": ["a", "b"], "a, b": ["a", "", "b"], "a ,b": ["a", "b"], "a,,b": ["a", "", "b"],
             "a,b,,": ["a", "b"], ",": [], "": [""]}
    got = _spark_tokens(spark, list(cases))
    for i, (value, want) in enumerate(cases.items()):
        assert got[i][0] == want, value


def test_all_short_strings(spark):
    values = ["".join(p) for n in range(5) for p in itertools.product("a, :", repeat=n)]
    got = _spark_tokens(spark, values)
    for i, v in enumerate(values):
        assert got[i][0] == model_tokens(v), repr(v)
        assert got[i][1] == model_split(v, ","), repr(v)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab,: \n\té", max_size=12), min_size=20, max_size=80))
def test_random_strings(spark, values):
    got = _spark_tokens(spark, values)
    for i, v in enumerate(values):
        assert got[i][0] == model_tokens(v), repr(v)


def test_line_break_before_trailing_delimiter(spark):
    # a trailing comma followed by a line break is not a trailing delimiter
    got = _spark_tokens(spark, ["a,,\n", "x,\n,"])
    assert got[0][1] == ["a", "", "\n"]
    assert got[1][1] == ["x", "\n"]


def test_blank_tokens_and_numbers(spark):
    # a made-up host metric line and number tokens
    df = spark.createDataFrame([("10:00:01 AM  all 12.5 0 0 0 0 0",)], "value string")
    toks = df.select(blank_tokens("value").alias("t")).first().t
    assert toks == ["10:00:01", "AM", "all", "12.5", "0", "0", "0", "0", "0"]
    samples = ["12.5", "-3", "+4.", ".5", "1e5", "2.5E-3", "nan", "inf", "-nan", "12,50", "", "1e999",
               "0x10", "1d", " 1", "1\n"]
    rows = spark.createDataFrame([(s,) for s in samples], "s string").select(
        "s", finite_number(F.col("s")).alias("v")).collect()
    got = {r.s: r.v for r in rows}
    assert got["12.5"] == 12.5 and got["-3"] == -3.0 and got["+4."] == 4.0 and got[".5"] == 0.5
    assert got["1e5"] == 1e5 and got["2.5E-3"] == 2.5e-3
    for bad in ["nan", "inf", "-nan", "12,50", "", "1e999", "0x10", "1d", " 1", "1\n"]:
        assert got[bad] is None, bad
