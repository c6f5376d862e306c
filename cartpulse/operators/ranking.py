"""Top-k per group and the padded slot documents of the best-seller reports.

``top_k`` uses ``row_number`` with a ``<= n`` filter, which Spark plans as a
per-partition group limit before the shuffle, so each task forwards at most
``n`` rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shop import info_slot

SLOT_NAMES = ("first_info", "second_info", "third_info")


def top_k(df: DataFrame, by: list[str], order: list[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group of ``by`` by a total ``order``."""
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))


def top_k_slots(ranked: DataFrame, by: list[str], id_col: str, sells_col: str,
                id_key: str, n: int = 3, rank_col: str = "rank") -> DataFrame:
    """Pivot ranks 1..n of each group into ``first_info``.. map columns.

    Groups present in ``ranked`` with a NULL rank (no product) still get a row
    of padded slots.
    """
    aggs = [F.max(F.when(F.col(rank_col) == i + 1,
                         F.struct(F.col(id_col).alias("id"), F.col(sells_col).alias("sells"))))
             .alias(f"_s{i}") for i in range(n)]
    grouped = ranked.groupBy(*by).agg(*aggs)
    names = SLOT_NAMES[:n] if n <= len(SLOT_NAMES) else [f"info_{i + 1}" for i in range(n)]
    return grouped.select(*by, *[info_slot(F.col(f"_s{i}.id"), F.col(f"_s{i}.sells"), id_key)
                                 .alias(names[i]) for i in range(n)])
