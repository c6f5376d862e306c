"""Find personal data in texts.

Regular expressions propose spans, validators confirm those that carry a
checksum or have a fixed form, and words near a span adjust its score.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_documents
from .spans import joined, of_kinds, with_spans

KINDS = ("email", "ip", "card", "phone", "iban")

# Score of a confirmed span before its context is read.
BASE_SCORE = {"email": 0.8, "ip": 0.5, "card": 0.7, "phone": 0.6, "iban": 0.8}

# Words that make a span likelier to be what it looks like.
CONTEXT = {"email": ("mail", "contact", "write"), "ip": ("ip", "address", "host", "server"),
           "card": ("card", "visa", "credit", "payment"), "phone": ("phone", "call", "tel", "mobile", "fax"),
           "iban": ("iban", "account", "bank", "transfer")}
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.2

# Characters of an account number (IBAN) by country.
IBAN_LENGTH = {"AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24,
               "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26, "IT": 27, "LI": 21,
               "LT": 20, "LU": 20, "LV": 21, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24,
               "SI": 19, "SK": 24, "TR": 26}


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn check."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        d = d * 2 if i % 2 else d
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number passes the mod-97 check."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def personal_data_finder() -> Callable[[str], list[tuple]]:
    """A function from a text to its spans (kind, start, end, score), ordered
    by kind and start.  Its time is linear in the text's length."""
    local = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
    domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    # Addresses and card numbers both lie within such a run.
    run = re.compile(r"[0-9][0-9.\x20-]{6,}")
    ip = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
    card = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
    phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    account = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
    number = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
    digits_only = re.compile(r"[^0-9]+")
    context = {k: re.compile(r"\b(?:" + "|".join(v) + r")", re.I) for k, v in CONTEXT.items()}

    def emails(text: str) -> list[tuple[int, int]]:
        found, end, at = [], 0, text.find("@")
        while at >= 0:
            start = at
            while start > end and text[start - 1] in local:
                start -= 1
            m = domain.match(text, at + 1) if start < at else None
            if m:
                end = m.end()
                found.append((start, end))
            at = text.find("@", max(end, at + 1))
        return found

    def small(number: str) -> bool:
        number = number.lstrip("0")
        return len(number) < 3 or len(number) == 3 and number <= "255"

    def accounts(text: str) -> list[tuple[int, int]]:
        """Numbers of their country's length, from every place where one can begin."""
        found, last = [], 0
        for m in account.finditer(text):
            length, taken, at = IBAN_LENGTH.get(m[0][:2], 0), [], m.start()
            while at < len(text) and len(taken) < length:
                if text[at] in number:
                    taken.append(text[at])
                elif text[at] != " " or text[at - 1] == " ":
                    break
                at += 1
            ends = not text[at:at + 1].isalnum()
            if length and m.start() >= last and len(taken) == length and ends and mod97("".join(taken)):
                found.append((m.start(), last := at))
        return found

    def find(text: str) -> list[tuple]:
        found = {k: [] for k in KINDS}
        if "@" in text:
            found["email"] = emails(text)
        for r in run.finditer(text):
            at, part = r.start(), r[0]
            if part.count(".") > 2:
                found["ip"] += [(at + m.start(), at + m.end()) for m in ip.finditer(part) if all(map(small, m[0].split(".")))]
            for m in card.finditer(part):
                digits = digits_only.sub("", m[0])
                if 13 <= len(digits) <= 19 and luhn(digits):
                    found["card"].append((at + m.start(), at + m.end()))
        if "+" in text:
            found["phone"] = [m.span() for m in phone.finditer(text) if 9 <= len(digits_only.sub("", m[0])) <= 15]
        found["iban"] = accounts(text)
        return [(k, s, e, BASE_SCORE[k] + CONTEXT_GAIN * bool(
                    context[k].search(text, max(0, s - CONTEXT_CHARS), s) or context[k].search(text, e, e + CONTEXT_CHARS)))
                for k in KINDS for s, e in found[k]]

    return find


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add personal_data: spans (kind, start, end, score) of every whole text.

    Kinds are email, ip, card (13 to 19 digits that pass Luhn), phone (9 to 15
    digits) and iban (mod-97).  Offsets count code points.  Null and empty
    texts have no spans; repeated rows get equal ones.
    """
    return with_spans(docs, personal_data_finder, "personal_data", text_col)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the spans."""
    docs = read_documents(spark, data_dir).select("doc_id", F.col("text"))
    found = F.col("personal_data")
    base = KINDS[:4]
    return find_personal_data(docs).select(
        "doc_id", *[F.size(of_kinds(found, k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(joined(of_kinds(found, *base)).cast("binary"), 256).alias("base_sha256"), joined(found).alias("spans"),
        F.size(of_kinds(found, "iban")).cast("long").alias("n_iban"),
        F.transform(found, lambda s: s["score"]).alias("scores"))
