"""Spans found in texts: shared code of the operators that search texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<kind:string,start:long,end:long,score:double>>"


def with_spans(docs: DataFrame, finder: Callable[[], Callable[[str], list[tuple]]], name: str,
               text_col: str = "text") -> DataFrame:
    """Add the column ``name`` with the spans that a function finds in the text.

    ``finder`` is called once in every task and returns that function, which
    gives (kind, start, end, score) with code point offsets, end exclusive.
    Null texts are searched as empty ones.
    """
    keep = [c for c in docs.columns if c != name]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("score", pa.float64())]))
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            found = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find(t.as_py() or "")] for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, kind)], [*keep, name])

    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*keep, F.col(text_col).alias("searched_text")).mapInArrow(search, f"{schema}, `{name}` {SPAN}")


def joined(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))
