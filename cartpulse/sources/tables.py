"""Batch reads of the landing tables with their declared schemas.

Each table is ``<data_dir>/<name>.parquet`` (a file or a folder of files,
possibly partitioned by its day column).  Filters on the day column are kept
bare so that Catalyst pushes them into the scan and prunes partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import TABLES


# Marks a catalog schema where a data folder is expected.
CATALOG = "catalog:"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landing table or feed as a batch DataFrame.

    ``data_dir`` is a folder, or ``catalog:<schema>`` for tables of the same
    names in a schema of the session's catalog.
    """
    if data_dir.startswith(CATALOG):
        return spark.table(f"{data_dir.removeprefix(CATALOG)}.{name}").select(*TABLES[name].names)
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def scan_dimension(spark: SparkSession, data_dir: str, name: str = "product_prices",
                   columns: list[str] | None = None) -> DataFrame:
    """Read a whole dimension table (the price list), optionally only some
    columns.  Long-running stream jobs read it once at start."""
    df = read_table(spark, data_dir, name)
    return df.select(*columns) if columns else df


def day_string(day: dt.date | str) -> str:
    """A day as the yyyyMMdd partition string."""
    if isinstance(day, str):
        return day.replace("-", "")
    return day.strftime("%Y%m%d")


def scan_day(df: DataFrame, day_col: str, day: dt.date | str | None) -> DataFrame:
    """Keep one day partition; ``None`` keeps every day."""
    if day is None:
        return df
    return df.where(F.col(day_col) == F.lit(day_string(day)))


def relative_day(as_of: dt.date | str, offset: int) -> dt.date:
    """The calendar day ``offset`` days from ``as_of`` (-1 is the report day)."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of if "-" in as_of else
                                      f"{as_of[:4]}-{as_of[4:6]}-{as_of[6:]}")
    return as_of + dt.timedelta(days=offset)


def day_of_partition(col: str | Column) -> Column:
    """A yyyyMMdd partition string as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c, "yyyyMMdd")


def day_number(col: str | Column) -> Column:
    """A yyyyMMdd partition string as a bigint such as 20261005."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("bigint")
