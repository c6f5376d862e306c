"""Find credentials in texts.

An Aho-Corasick automaton finds keywords in one pass.  Regular expressions,
anchored at a hit, then read what follows, and tokens that embed a checksum
are confirmed by it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_documents
from .spans import joined, of_kinds, with_spans

KINDS = ("assign", "access", "hex", "token")

# Words before an assigned credential.
ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")

# Prefixes of tokens whose last six characters are a checksum of the 30 before.
CHECKED = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def token_checksum(body: str) -> str:
    """The CRC-32 of a token's body as six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, d = divmod(value, 62)
        digits = BASE62[d] + digits
    return digits


def secret_finder() -> Callable[[str], list[tuple]]:
    """A function from a text to its spans (kind, start, end, score), ordered
    by start and kind."""
    words = ahocorasick.Automaton()
    for kind, group in (("assign", ASSIGNED), ("access", ("akia",)), ("token", CHECKED)):
        for word in group:
            words.add_word(word, (kind, len(word)))
    words.make_automaton()
    patterns = {
        "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                             re.I | re.A),
        "access": re.compile(r"AKIA[A-Z0-9]+"),
        "token": re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
    }
    long_enough = {"assign": lambda m: len(m[1]) >= 6, "access": lambda m: len(m[0]) >= 20,
                   "token": lambda m: token_checksum(m[1][:30]) == m[1][30:]}
    hexes = re.compile(r"[0-9a-f]{24,}")
    lower = {i: i + 32 for i in range(65, 91)}

    def find(text: str) -> list[tuple]:
        folded = text.lower()
        if len(folded) != len(text):  # some letters grow, which would move the hits
            folded = text.translate(lower)
        found, ends = [], dict.fromkeys(patterns, 0)
        for start, kind in sorted((end + 1 - size, kind) for end, (kind, size) in words.iter(folded)):
            if start >= ends[kind] and (m := patterns[kind].match(text, start)):
                ends[kind] = m.end()
                if long_enough[kind](m):
                    found.append((kind, start, m.end(), 1.0))
        found += [("hex", *m.span(), 0.5) for m in hexes.finditer(text)]
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))

    return find


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add secrets: spans (kind, start, end, score) of every whole text.

    Kinds are assign (a value of six or more characters given to a password,
    secret, token or API key), access (cloud access key ids), hex (24 or more
    hexadecimal digits) and token (tokens confirmed by their own checksum).
    Offsets count code points.  Null and empty texts have no spans; repeated
    rows get equal ones.
    """
    return with_spans(docs, secret_finder, "secrets", text_col)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and the spans."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found, base = F.col("secrets"), KINDS[:3]
    return find_secrets(docs).select(
        "doc_id", *[F.size(of_kinds(found, k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(joined(of_kinds(found, *base)).cast("binary"), 256).alias("base_sha256"), joined(found).alias("spans"),
        F.size(of_kinds(found, "token")).cast("long").alias("n_token"))
