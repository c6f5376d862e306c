"""From raw documents to packed training sequences.

The stages run one after another, each on all that the one before has kept:
toxic documents go, then exact copies, then near copies; sources are mixed to
their weights, and the mix is packed into sequences of tokens.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.llm.common import free_name, read_documents, shared_folder
from cartpulse.llm.exact_dedup import find_copies
from cartpulse.llm.mixing import mix_sources, mixed_documents
from cartpulse.llm.near_duplicates import without_near_duplicates
from cartpulse.llm.packing import pack_documents, tokenizer_path
from cartpulse.llm.toxicity import score_toxicity


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keeps_columns(stage: Stage) -> Stage:
    """Give columns of one's own neutral names while a stage runs, so that none
    is taken for a column that the stage adds.  Where the result has a column of
    the same name, one's own gets an underscore."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        own = {c: f"own_column_{i}" for i, c in enumerate(docs.columns) if c not in COLUMNS}
        result = stage(spark, docs.toDF(*[own.get(c, c) for c in docs.columns]), sf_dir)
        for name, neutral in own.items():
            result = result.withColumnRenamed(neutral, free_name(result.drop(neutral), name))
        return result
    return run_stage


@keeps_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model, learned from the table ``labels``, does not
    find toxic."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return score_toxicity(docs, labels).where("predicted = 0").select(docs.columns)


@keeps_columns
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return find_copies(docs).where("kept").select(docs.columns)


@keeps_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return without_near_duplicates(docs)


@keeps_columns
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixed_documents(mix_sources(docs), docs.columns)
    return mixed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else mixed


@keeps_columns
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every piece of a document and its place in a training
    sequence."""
    return pack_documents(docs, tokenizer_path())


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_exact_copies), ("near copies", drop_near_copies),
          ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``.

    Every stage's result is written to the shared folder and read again; the
    files go when the session ends.  Null texts are read as empty ones; they are
    copies of each other, and the mix takes no document without words.  Of
    equal or similar texts the one with the smallest doc_id stays, of repeated
    rows one.  Other columns keep their values.  Empty tables give an empty
    result.
    """
    folder = shared_folder(spark, f"corpus-{uuid.uuid4().hex}")
    docs = read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
