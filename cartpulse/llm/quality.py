"""Quality rules: measure every text and keep those within all limits.

The limits stand in a table.  They are compiled into one projection over
columns that Spark computes itself; no user function runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SPACE, free_name, read_documents, text_of

# Words in a window whose repetition counts.
WINDOW = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "for", "a", "it",
              "der", "die", "das", "und", "ist", "ein", "nicht", "mit", "von", "zu",
              "le", "la", "les", "de", "et", "des", "un", "une", "en", "que",
              "el", "los", "y", "se", "del", "por", "con", "para", "es", "no")

# A text in another script has none of these words, so the rule about them holds
# only where at least half of the words have one of these letters.
LETTERS = "[A-Za-z]"

# name, measure, lowest and highest value allowed (None: no limit).  Ratios
# are per word, except that duplicate lines are per line with a word.
RULES = (
    ("length", "n_words", 20, None),
    ("repetition", "repeat_ratio", None, 0.3),
    ("word_length", "mean_word_chars", 2, 20),
    ("symbols", "symbol_ratio", None, 0.25),
    ("stop_words", "stop_ratio", 0.02, None),
    ("duplicate_lines", "dup_line_ratio", None, 0.5),
)


def repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more, each counted once, given
    the hashes of all windows in order."""
    def spots(h: Column) -> Column:
        """Sorted starts of the repeated windows."""
        pairs = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.transform(F.array(pairs), lambda p: F.array_sort(F.transform(
            F.filter(p, lambda x, k: (F.get(p, k - 1)["h"].eqNullSafe(x["h"])) | (F.get(p, k + 1)["h"].eqNullSafe(x["h"]))),
            lambda x: x["i"])))[0]

    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
    covered = F.aggregate(spots(hashes), start, lambda a, i: F.struct(
        (a["total"] + i + WINDOW - F.greatest(i, a["end"])).alias("total"), (i + WINDOW).alias("end")), lambda a: a["total"])
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(F.lit(0))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts n_words, word_chars, n_symbols, n_lines (with a word),
    n_dup_lines, n_repeat_words, n_latin_words and n_stop_words."""
    words, lines, hashes = (free_name(docs, n) for n in ("words", "lines", "hashes"))
    text = text_of(text_col)
    split = (docs.withColumn(words, F.filter(F.split(text, SPACE + "+"), lambda w: w != ""))
                 .withColumn(lines, F.filter(F.split(text, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))))
    windows = F.size(words) - (WINDOW - 1)
    hashed = split.withColumn(hashes, F.when(windows > 0, F.transform(
        F.sequence(F.lit(1), windows), lambda i: F.xxhash64(F.slice(F.col(words), i, F.lit(WINDOW)))))
        .otherwise(F.array().cast("array<bigint>")))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": repeated_words(F.col(hashes)),
        "n_latin_words": F.size(F.filter(words, lambda w: w.rlike(LETTERS))),
        "n_stop_words": F.size(words) - F.size(F.filter(words, lambda w: ~F.lower(w).isin(*STOP_WORDS))),
    }
    return hashed.withColumns({n: c.cast("long") for n, c in counts.items()}).drop(words, lines, hashes)


def broken_rules(rules: Sequence[tuple] = RULES) -> Column:
    """The names of the rules that a measured text breaks."""
    per = lambda n, d: F.when(F.col(d) > 0, F.col(n) / F.col(d)).otherwise(F.lit(0.0))
    measures = {"n_words": F.col("n_words"), "repeat_ratio": per("n_repeat_words", "n_words"),
                "mean_word_chars": per("word_chars", "n_words"), "symbol_ratio": per("n_symbols", "n_words"),
                "stop_ratio": F.when(2 * F.col("n_latin_words") >= F.col("n_words"), per("n_stop_words", "n_words")).otherwise(F.lit(1.0)), "dup_line_ratio": per("n_dup_lines", "n_lines")}

    def breaks(measure: str, low, high) -> Column:
        value = measures[measure]
        sides = [value < low] * (low is not None) + [value > high] * (high is not None)
        return reduce(lambda a, b: a | b, sides)

    return F.array_compact(F.array(*[F.when(breaks(m, low, high), F.lit(name)) for name, m, low, high in rules]))


def apply_quality_rules(docs: DataFrame, rules: Sequence[tuple] = RULES, text_col: str = "text") -> DataFrame:
    """Add the measures, broken (names of the rules a text breaks) and kept.

    A null text is measured as an empty one, which breaks the length rule.
    Rows are judged one by one, so repeated rows get equal verdicts and an
    empty table an empty result.  Columns named like an added one are replaced.
    """
    return (measure(docs, text_col).withColumn("broken", broken_rules(rules))
                                   .withColumn("kept", F.size("broken") == 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = apply_quality_rules(read_documents(spark, data_dir).select("doc_id", "text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"), "broken")
