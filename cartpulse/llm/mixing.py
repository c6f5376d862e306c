"""Mix sources of documents to target weights.

Every source gets a budget of words.  Its documents stand in a reproducible
random order; the mix takes them from the front until the budget is used up,
and starts again from the first document when a budget exceeds the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import SPACE, order_key, read_documents, settle, text_of, with_sum_before

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_EPOCHS = 2.0


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """Give every source its target.

    ``sizes`` has one row per source: source, source_size.  Sources in code
    point order (null last) take the ``weights`` in turn, repeating.  Together
    they get ``share`` times all words; no target exceeds ``most_epochs``
    times its source, and what a full source cannot take goes to the others by
    weight.  Adds source_no (from 1) and target.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    numbered = sizes.withColumn("source_no", F.row_number().over(by_name))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1)
    ready = (numbered.withColumn("weight", weight)
                     .withColumn("most", F.col("source_size") * F.lit(float(most_epochs)))
                     .withColumn("fills_at", F.col("most") / F.col("weight")))
    # Sources fill up in the order of fills_at.  A source is full if the rate
    # at which words are handed out, once all before it are full, reaches it.
    order = Window.orderBy("fills_at", "source_no")
    before, onward = (order.rowsBetween(Window.unboundedPreceding, -1),
                      order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rated = ready.withColumn(
        "rate", (F.sum("source_size").over(everything) * F.lit(float(share))
                 - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    full = F.col("fills_at") <= F.col("rate")
    rate = F.min_by(F.when(~full, F.col("rate")), F.when(~full, F.struct("fills_at", "source_no"))).over(everything)
    return (rated.withColumn("open_rate", rate)
                 .withColumn("target", F.when(full, F.col("most")).otherwise(F.col("weight") * F.col("open_rate")))
                 .select("source", "source_no", "source_size", "source_rows", "target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most_epochs: float = MOST_EPOCHS, seed: int = 0, text_col: str = "text",
                source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """Decide how many words of each document the mix takes.

    Adds to the columns of ``docs``: size (words of the text), source_size,
    target (words the mix wants of the source) and taken (words it takes of
    this document, repeats counted).  The document at which a budget runs out
    is taken in part, so each source's taken words are its rounded target.

    Null and empty texts have no words and are never taken.  A null source is
    a source of its own.  Repeated rows count as documents of their own; rows
    equal in id and text may swap places.  An empty table gives an empty
    result.  Columns of ``docs`` named like an added one are replaced.
    """
    own = ["size", "source_size", "target", "taken"]
    keep = [c for c in docs.columns if c not in own]
    names = {"mix_source": F.col(source_col), "mix_size": F.regexp_count(text_of(text_col), F.lit(r"[^\x20\x09-\x0D]+")).cast("long"),
             "mix_key": order_key(F.col(id_col), seed=seed)}
    sized = docs.select(*keep, *[c.alias(n) for n, c in names.items()])
    totals = (sized.groupBy(F.col("mix_source").alias("source"))
                   .agg(F.sum("mix_size").alias("source_size"), F.count(F.lit(1)).alias("source_rows")))
    targets = settle(source_targets(totals, weights, share, most_epochs))
    rows = targets.agg(F.sum("source_rows")).first()[0] or 0
    plan = F.broadcast(targets.select(  # one row per source
        F.col("source").alias("plan_source"), F.col("source_no").alias("mix_no"),
        F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target")))
    placed = sized.join(plan, F.col("mix_source").eqNullSafe(F.col("plan_source"))).drop("plan_source")
    summed = with_sum_before(placed, "mix_no", "mix_key", [id_col, "mix_size"], "mix_size", rows, "mix_before")
    goal = F.round("mix_target").cast("long")
    whole = F.when(F.col("mix_source_size") > 0, F.floor(goal / F.col("mix_source_size"))).otherwise(F.lit(0))
    rest = goal - whole * F.col("mix_source_size")
    last = F.least(F.greatest(rest - F.col("mix_before"), F.lit(0)), F.col("mix_size"))
    return summed.select(*keep, F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                         F.col("mix_target").alias("target"),
                         (whole * F.col("mix_size") + last).cast("long").alias("taken"))


def mixed_documents(mix: DataFrame, columns: list[str], text_col: str = "text") -> DataFrame:
    """The documents of a mix: one row for each time a document is taken, the
    last one cut to the words taken of it.  Returns ``columns``."""
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(F.lit(0)).cast("int")
    part = (F.col("taken") - whole * F.col("size")).cast("int")
    # Words with the white space that follows them; a text may begin with some.
    words = F.split(text_of(text_col), r"(?<=" + SPACE + r")(?=[^\x20\x09-\x0D])")
    cut = F.array_join(F.slice(words, F.lit(1), part + text_of(text_col).rlike("^" + SPACE).cast("int")), "")
    texts = F.concat(F.array_repeat(F.col(text_col), whole),
                     F.when(part > 0, F.array(cut)).otherwise(F.array().cast("array<string>")))
    taken = mix.where(F.col("taken") > 0).withColumn("mix_text", F.explode(texts))
    return taken.select(*[F.col("mix_text").alias(c) if c == text_col else F.col(c) for c in columns])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the training mix takes of every document: sources weigh
    5, 2 and 1 in turn, and the mix holds one and a half times the corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")
