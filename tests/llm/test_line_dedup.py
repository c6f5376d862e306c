from collections import defaultdict

from cartpulse.llm.line_dedup import drop_repeated_lines, empty_index

from .conftest import SCHEMA, frame

SPACES = " \t\n\x0b\x0c\r"


def brute_force(texts):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))
    docs = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            docs[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 20 and len(docs[key(line)]) >= 3 and max(docs[key(line)]) != i
    return {i: "\n".join(x for x in (t or "").split("\n") if not gone(i, x)) for i, t in texts.items()}


def test_lines_return_when_documents_are_removed(spark, odd_texts):
    shared = ["This line is repeated everywhere.", "A second line that comes again", "only a short one"]
    texts = odd_texts + [f"start {i}\n  {shared[i % 2].upper() if i % 3 else shared[i % 2]}\r\n{shared[2]}\n" for i in range(9)]
    docs = frame(spark, texts)
    index = empty_index(spark).add(docs.where("doc_id < 17")).add(docs.where("doc_id >= 17"))
    read = lambda df: {r.doc_id: r.text for r in df.collect()}
    assert read(drop_repeated_lines(docs, index)) == brute_force(dict(enumerate(texts)))
    gone = [16, 18, 20, 21]
    left = docs.where(~docs.doc_id.isin(gone))
    smaller = index.remove(docs.where(docs.doc_id.isin(gone)).select("doc_id"))
    assert read(drop_repeated_lines(left, smaller)) == brute_force({i: t for i, t in enumerate(texts) if i not in gone})


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_lines(docs, empty_index(spark).add(docs)).count() == 0


def test_many_repeated_lines_in_one_document(spark):
    """The time is linear in a document's lines."""
    lines = [f"a repeated line with the number {i}" for i in range(200_000)]
    docs = frame(spark, ["\n".join(lines), "\n".join(lines[::2] + ["own"]), "\n".join(lines[::-1])])
    rows = {r.doc_id: r for r in drop_repeated_lines(docs, empty_index(spark).add(docs)).collect()}
    assert [rows[i].n_dropped for i in range(3)] == [100_000, 100_000, 0]
    assert rows[0].text == "\n".join(lines[1::2]) and rows[1].text == "own"
