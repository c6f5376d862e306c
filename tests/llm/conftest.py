"""Small tables, made up for these tests, with odd rows: nulls, empty and very
long texts, repeated rows and extra columns whose names clash with results."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts, **columns):
    """A table of documents with the given texts."""
    rows = [(i, t, "en", columns.get("source", ["a"] * len(texts))[i], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_texts():
    prose = " ".join(f"word{i % 97}x{i % 13}" for i in range(300))
    return [prose, prose.replace("word5x5", "other"), "  " + prose.replace(" ", "\n", 3), None, "", " \t\n", "short text",
            "short  text", "a" * 30_000, "x y " * 9_000, prose + " tail", prose, "İstanbul 　 \x1c ünï\r\nTOKEN: abcdefgh"]
