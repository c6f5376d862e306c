"""Find documents whose texts are equal, byte by byte.

Texts are split into groups by length and then by successive runs of bytes,
most significant first, as a radix sort does.  A group of one is finished at
once, and a group whose texts have ended holds copies.  Runs grow sixteenfold,
so a text of a gigabyte takes seven steps.  Groups are only counted, never
gathered, so a group of any size is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SPACE, free_name, read_documents, settle, text_of

FIRST_BYTES = 32
STEP_BYTES = 1024
STEP_GROWTH = 16


def normalised(text_col: str = "text") -> Column:
    """The text with every run of white space replaced by one space."""
    return F.regexp_replace(text_of(text_col), SPACE + "+", " ")


def split_groups(texts: DataFrame) -> DataFrame:
    """Split ``texts`` (row, id, group, rest) by the bytes of rest until every
    group is a single text or has ended.

    Rows of one group must have equally long rests.  Returns row, first (null
    flag, id and row of the group's first document) and copies for all rows
    that have a copy.
    """
    finished, width = [], STEP_BYTES
    while True:
        cut = texts.select("row", "id", "group", F.substring("rest", 1, width).alias("head"),
                           F.expr(f"substring(rest, {width + 1})").alias("rest"))
        groups = (cut.groupBy("group", "head")
                     .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
                     .where("copies > 1"))
        shared = settle(cut.join(groups, ["group", "head"])
                           .select("row", "id", F.col("first.row").alias("group"), "rest", "first", "copies"))
        finished.append(shared.where(F.length("rest") == 0).select("row", "first", "copies"))
        texts = shared.where(F.length("rest") > 0).select("row", "id", "group", "rest")
        if texts.isEmpty():
            return reduce(DataFrame.unionAll, finished)
        width *= STEP_GROWTH


def find_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Add keep_id (id of the document that stays), group_size and kept.

    Texts are equal when they are identical after every run of white space is
    replaced by one space; null counts as empty.  Of equal texts the row with
    the smallest id stays, of repeated rows exactly one; null ids come last.
    An empty table gives an empty result.  Columns of ``docs`` named like an
    added one are replaced.
    """
    keep = [c for c in docs.columns if c not in ("keep_id", "group_size", "kept")]
    size, head, row = (free_name(docs, n) for n in ("text_size", "text_head", "row_no"))
    whole = normalised(text_col).cast("binary")
    keyed = docs.select(*keep, F.length(whole).alias(size), F.substring(whole, 1, FIRST_BYTES).alias(head))
    # Most texts differ from all others in length or first bytes already.
    alike = settle(keyed.groupBy(size, head).count().where("count > 1").select(size, head))
    candidates = settle(keyed.join(alike, [size, head], "left_semi").withColumn(row, F.monotonically_increasing_id()))
    copies = split_groups(candidates.select(F.col(row).alias("row"), F.col(id_col).alias("id"),
                                            F.col(size).cast("long").alias("group"), whole.alias("rest")))
    copies = copies.select(F.col("row").alias(row), F.col("first.id").alias("first_id"),
                           F.col("first.row").alias("first_row"), F.col("copies").alias("copy_count"))
    resolved = candidates.join(copies, row, "left")
    is_copy = F.col("first_row").isNotNull()
    decided = resolved.select(
        *keep, F.when(is_copy, F.col("first_id")).otherwise(F.col(id_col)).alias("keep_id"),
        F.coalesce("copy_count", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first_row") == F.col(row), F.lit(True)).alias("kept"))
    single = keyed.join(alike, [size, head], "left_anti").select(
        *keep, F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    return single.unionAll(decided)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays and the hash of its text."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", F.sha2(normalised().cast("binary"), 256).alias("text_sha256"))
    return find_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
