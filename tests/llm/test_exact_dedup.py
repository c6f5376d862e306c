import re
from collections import defaultdict

from pyspark.sql import functions as F

from cartpulse.llm.exact_dedup import find_copies

from .conftest import SCHEMA, frame


def test_equals_grouping_by_the_whole_text(spark, odd_texts):
    texts = odd_texts + ["b" * 2000, "b" * 2000, "b" * 1999 + "c", "b" * 20_000, "b" * 20_000, "b" * 19_999 + "c"]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    docs = frame(spark, texts).withColumn("kept", F.lit("clash")).withColumn("row_no", F.lit(1))
    result = find_copies(docs)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in result.collect()}
    assert got == want
    assert "row_no" in result.columns


def test_repeated_rows_keep_one_and_null_ids_come_last(spark):
    docs = spark.createDataFrame([(1, "t", None, None, 1)] * 3 + [(None, "t", None, None, 1), (None, "u", None, None, 1)], SCHEMA)
    rows = find_copies(docs).collect()
    assert sorted(r.text for r in rows if r.kept) == ["t", "u"]
    assert {r.keep_id for r in rows if r.text == "t"} == {1}


def test_empty_table(spark):
    assert find_copies(spark.createDataFrame([], SCHEMA)).count() == 0
