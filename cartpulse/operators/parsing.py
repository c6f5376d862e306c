"""Parsing and filtering of feed records, column-wise and inside the JVM.

Each parser keeps the record's ``partition``, ``offset``, ``timestamp`` (and
``topic``/``key`` where present) and adds named fields.  A line that does not
have the shape a job reads is dropped; ``*_reject_reason`` says why, for the
quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.shop import is_info, is_login, not_error, platform_of
from ..functions.text import blank_tokens, comma_fields, finite_number, log_tokens, token
from ..sources.feeds import spread

LOGIN_TOKENS = 16
REGISTRATION_TOKENS = 17

# Host metric families by blank-separated token count, and the 0-based token
# positions each family reads, in output order.
HOST_FAMILIES = {
    "cpu": (9, (3,), ("cpu_percent",)),
    "memory": (12, (2, 3, 4), ("free_memory", "used_memory", "memory_percent")),
    "disk": (7, (2, 3, 4), ("tps", "rtps", "wtps")),
    "network": (10, (3, 5, 6), ("rxpck", "rxkb", "txkb")),
}
HOST_GAUGES = [g for _, _, names in HOST_FAMILIES.values() for g in names]


def _passthrough(df: DataFrame) -> list[str]:
    return [c for c in ("key", "topic", "partition", "offset", "timestamp") if c in df.columns]


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst inlines a projected column into every expression that uses it
    (and pushes filters below the projection), so a column read by many
    expressions would be recomputed each time; a lambda variable is not.
    """
    return F.transform(F.array(value), body)[0]


# ---------------------------------------------------------------- order feed


def parse_order_lines(df: DataFrame, min_fields: int = 3,
                      keep: list[str] | None = None) -> DataFrame:
    """Order id, product id and basket position of lines with enough fields.

    Fields are exact strings: no trimming, no case change, no number check.
    The totals job needs 3 fields, the best-seller jobs only 2.
    """
    keep = keep if keep is not None else _passthrough(df)
    fields = comma_fields("value")
    return (spread(df.select(*keep, "value")).select(*keep, fields.alias("_f"))
              .where(F.size("_f") >= min_fields)
              .select(*keep,
                      token(F.col("_f"), 0).alias("order_id"),
                      token(F.col("_f"), 1).alias("product_id"),
                      token(F.col("_f"), 2).alias("add_to_cart_order")))


# ---------------------------------------------------------- application logs


def log_fields(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every record with ``n_tokens`` and the fields the log jobs read by
    position: user_name (14), log_level (8), action (10), service_token (6)
    and status (12).  The tokens are computed once per record."""
    keep = keep if keep is not None else _passthrough(df)

    def fields(t: Column) -> Column:
        return F.struct(F.size(t).alias("n_tokens"), token(t, 14).alias("user_name"),
                        token(t, 8).alias("log_level"), token(t, 10).alias("action"),
                        token(t, 6).alias("service_token"), token(t, 12).alias("status"))

    base = spread(df.select(*keep, "value"))
    parsed = base.select(*keep, _bind(log_tokens("value"), fields).alias("_l"))
    return parsed.select(*keep, "_l.*")


def parse_login_log(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """User, level and action of 16-token login lines (tokens 14, 8, 10);
    also the service (token 6) and status (token 12) the failure report reads."""
    return log_fields(df, keep).where(F.col("n_tokens") == LOGIN_TOKENS).drop("n_tokens")


def parse_registration_log(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """User and level of 17-token registration lines (tokens 14 and 8)."""
    return (log_fields(df, keep).where(F.col("n_tokens") == REGISTRATION_TOKENS)
            .drop("n_tokens", "action", "service_token", "status"))


def filter_info_level(df: DataFrame, level_col: str = "log_level") -> DataFrame:
    """Rows at level exactly 'INFO' (case-sensitive), as the nightly reports count."""
    return df.where(is_info(level_col))


def filter_successful_logins(df: DataFrame) -> DataFrame:
    """Level not 'ERROR' and action 'LOGIN', both ignoring case."""
    return df.where(not_error("log_level") & is_login("action"))


def filter_successful_registrations(df: DataFrame) -> DataFrame:
    """Level not 'ERROR', ignoring case; the action is not checked."""
    return df.where(not_error("log_level"))


# -------------------------------------------------------------- host metrics
HOST_POSITIONS = sorted({p for _, positions, _ in HOST_FAMILIES.values() for p in positions})


def host_line(value: Column | str) -> Column:
    """A struct describing one host metric line: ``family`` (NULL for an
    unknown token count), ``reason`` ('token_count', 'not_number' or NULL when
    accepted) and the ten gauges, NULL outside the line's family."""
    v = F.col(value) if isinstance(value, str) else value

    def from_values(x: Column) -> Column:
        n = x["n"]
        family = None
        ok = None
        for name, (count, positions, _) in HOST_FAMILIES.items():
            all_set = None
            for p in positions:
                all_set = x[f"v{p}"].isNotNull() if all_set is None else all_set & x[f"v{p}"].isNotNull()
            family = F.when(n == count, F.lit(name)) if family is None else family.when(n == count, F.lit(name))
            ok = F.when(n == count, all_set) if ok is None else ok.when(n == count, all_set)
        reason = F.when(family.isNull(), F.lit("token_count")).when(~ok, F.lit("not_number"))
        gauges = [F.when(n == count, x[f"v{p}"]).alias(g)
                  for _, (count, positions, names) in HOST_FAMILIES.items()
                  for p, g in zip(positions, names)]
        return F.struct(F.when(reason.isNull(), family).alias("family"), reason.alias("reason"), *gauges)

    def from_tokens(t: Column) -> Column:
        values = F.struct(F.size(t).alias("n"), *[finite_number(token(t, p)).alias(f"v{p}") for p in HOST_POSITIONS])
        return _bind(values, from_values)

    return _bind(blank_tokens(v), from_tokens)


def host_metric_values(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every record with ``hostname`` (the record key), ``family``, ``reason``
    and the gauges; rejected lines have a NULL family.  Callers that shuffle
    the records anyway filter on ``family`` after the shuffle, so that the
    parsing runs in parallel on the shuffled side."""
    keep = keep if keep is not None else [c for c in _passthrough(df) if c != "key"]
    base = spread(df.select(*keep, F.col("key").alias("hostname"), "value"))
    parsed = base.select(*keep, "hostname", host_line("value").alias("_h"))
    return parsed.select(*keep, "hostname", "_h.family", "_h.reason", *[f"_h.{g}" for g in HOST_GAUGES])


def parse_host_metrics(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Family and gauges of accepted host metric lines.

    The family follows from the token count alone (9 cpu, 12 memory, 7 disk,
    10 network); the line is dropped unless every token the family reads is a
    finite decimal number.  Gauges outside the line's family are NULL.  The
    record key is the host name.
    """
    return host_metric_values(df, keep).where(F.col("family").isNotNull()).drop("reason")


def classify_client(df: DataFrame, client_col: str = "client") -> DataFrame:
    """Add ``platform``: exactly 'pc', exactly 'iOS', otherwise 'android'."""
    return df.withColumn("platform", platform_of(client_col))


def project_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select and rename columns: ``{new_name: source_column}``."""
    return df.select(*[F.col(src).alias(new) for new, src in mapping.items()])


def split_metric_families(parsed: DataFrame) -> dict[str, DataFrame]:
    """Route parsed host lines to one DataFrame per family."""
    out = {}
    for name, (_, _, names) in HOST_FAMILIES.items():
        rest = [c for c in parsed.columns if c not in HOST_GAUGES and c != "family"]
        out[name] = parsed.where(F.col("family") == name).select(*rest, *names)
    return out
