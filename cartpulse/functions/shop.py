"""Shop-specific column rules: reporting platform and top-N slot documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def platform_of(client: Column | str) -> Column:
    """Reporting platform: exactly 'pc', exactly 'iOS', otherwise 'android'.

    Case and blanks matter, so 'ios', 'PC', ' pc', 'mini_app' and NULL all
    report as 'android'.
    """
    c = F.col(client) if isinstance(client, str) else client
    return (F.when(c == "pc", F.lit("pc"))
             .when(c == "iOS", F.lit("iOS"))
             .otherwise(F.lit("android")))


def is_info(level: Column | str) -> Column:
    """Level exactly 'INFO', as the nightly reports accept."""
    c = F.col(level) if isinstance(level, str) else level
    return F.coalesce(c == "INFO", F.lit(False))


def not_error(level: Column | str) -> Column:
    """Any level but 'ERROR', ignoring case, as the live jobs accept."""
    c = F.col(level) if isinstance(level, str) else level
    return F.coalesce(F.upper(c) != "ERROR", F.lit(False))


def is_login(action: Column | str) -> Column:
    c = F.col(action) if isinstance(action, str) else action
    return F.coalesce(F.upper(c) == "LOGIN", F.lit(False))


def info_slot(product: Column, sells: Column, id_key: str = "product_id") -> Column:
    """One slot of a top-N document; a missing rank gives id '' and sells '0'."""
    return F.create_map(
        F.lit(id_key), F.coalesce(product, F.lit("")),
        F.lit("sells"), F.coalesce(sells.cast("string"), F.lit("0")))
