"""How likely each user is to log in again within the coming week.

A user's days with a login are taken to come at a steady rate of their own, and
the rates of all users to follow a gamma distribution.  The chance of at least
one such day in the coming week then has a closed form, which needs nothing but
the user's login days, of which older ones count less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_day
from ..operators.parsing import filter_successful_logins
from ..sources.tables import read_table

# What is assumed of a user before anything is known: login days, in how many days.
PRIOR_LOGIN_DAYS, PRIOR_DAYS = 0.3, 10.0


def return_scores(login_log: DataFrame, horizon: int = 7, half_life: float = 28.0) -> DataFrame:
    """(user_name, last_login, return_chance) for the ``horizon`` days after the
    latest day with a successful login.

    A day's weight halves with every ``half_life`` days of age.  Repeated rows
    change nothing, and rows without a user are left out.
    """
    logins = filter_successful_logins(login_log).where(F.col("user_name").isNotNull())
    days = logins.groupBy("user_name", utc_day("login_ts").alias("day")).agg(F.max("login_ts").alias("last_login"))
    ends = logins.agg(F.min(utc_day("login_ts")).alias("first"), F.max(utc_day("login_ts")).alias("last"))
    last, first = ends.select("last").scalar(), ends.select("first").scalar()
    step = 0.5 ** (1 / half_life)
    users = days.groupBy("user_name").agg(F.max("last_login").alias("last_login"),
                                          F.sum(F.pow(F.lit(step), F.date_diff(last, F.col("day")))).alias("active"))
    observed = (1 - F.pow(F.lit(step), F.date_diff(last, first) + 1)) / (1 - step) + PRIOR_DAYS  # a geometric series
    stays_away = F.pow(observed / (observed + horizon), F.col("active") + PRIOR_LOGIN_DAYS)
    return users.select("user_name", "last_login", (1 - stays_away).alias("return_chance"))


def user_return_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's chance of logging in within a week of the landed log's end."""
    return return_scores(read_table(spark, data_dir, "login_log"))
