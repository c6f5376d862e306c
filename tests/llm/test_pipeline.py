"""All stages on made-up documents with nulls, copies and clashing columns."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import SCHEMA, frame

CLASHES = ["kept", "group_size", "score", "size", "target", "taken", "predicted", "length", "piece", "ids"]


def tables(spark, folder, texts, toxic):
    docs = frame(spark, texts)
    for name in CLASHES:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id").cast("string")))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(toxic, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_own_columns_come_through(spark, tmp_path):
    words = random.Random(3)
    plain = [" ".join(f"w{words.randrange(5000)}" for _ in range(60)) for _ in range(40)]
    texts = [*plain, plain[0], plain[1] + " end", None, "", " \n", "x" * 50_000]
    tables(spark, tmp_path, texts, [(i, 1, int(i < 3)) for i in range(20)])
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in rows}
    assert ids and not ids & {40, 41, 42, 43, 44}
    for r in rows:
        for name in CLASHES:
            column = name + "_" if name in ("length", "piece", "ids") else name
            assert r[column] == f"{name}{r.doc_id}"
    assert all(len(r.ids) == 4 * r.length for r in rows)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
