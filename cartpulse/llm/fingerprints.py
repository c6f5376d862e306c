"""Fingerprints of texts that tell how much two texts have in common.

A fingerprint holds the hashes of a text's five-word shingles that lie below a
fixed fraction of all hashes.  Which shingles it keeps depends on nothing but
the shingles, so fingerprints can be merged, and a short text can be looked for
in a very long one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import SPACE, free_name, text_of
from .near_duplicates import shingles

BITS = 32
LIMIT = 1 << (BITS - 3)  # one hash in eight lies below
LEAST = 16  # the smallest hashes, kept wherever they lie, so that short texts have a fingerprint


def with_fingerprint(docs: DataFrame, name: str = "fingerprint", text_col: str = "text") -> DataFrame:
    """Add the column ``name``: the sorted hashes that a whole text retains.

    Words are runs of characters other than white space; a text of fewer than
    five is one shingle, one without words (null, empty or blank) has none.
    Equal texts have equal fingerprints.  A column of that name is replaced.
    """
    keep = [c for c in docs.columns if c.lower() != name.lower()]
    words = F.transform(F.filter(F.split(text_of(text_col), SPACE + "+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    spare = free_name(docs, "word_hashes")

    def retain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
            kept = []
            for start, end in zip([0, *ends[:-1]], ends):
                hashes = np.unique(shingles(flat[start:end]) >> np.uint64(64 - BITS))
                kept.append(hashes[:max(LEAST, np.searchsorted(hashes, LIMIT))].astype(np.int64))
            size = np.cumsum([0, *map(len, kept)]).astype(np.int32)
            values = np.concatenate(kept) if kept else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(size, values)], [*keep, name])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*keep).schema)
    return docs.select(*keep, words.alias(spare)).mapInArrow(retain, f"{schema}`{name}` array<long>")


def merged(one: Column, two: Column) -> Column:
    """The fingerprint of two texts' shingles taken together."""
    return F.filter(F.array_sort(F.array_union(one, two)), lambda h, i: (h < LIMIT) | (i < LEAST))


def _comparable(one: Column, two: Column) -> tuple[Column, Column]:
    """The hashes up to the largest one of which both fingerprints are complete."""
    reach = lambda f: F.when(F.size(f) < LEAST, 1 << BITS).otherwise(F.greatest(F.element_at(f, -1), F.lit(LIMIT - 1)))
    limit = F.least(reach(one), reach(two))
    return F.filter(one, lambda h: h <= limit), F.filter(two, lambda h: h <= limit)


def likeness(one: Column, two: Column) -> Column:
    """Estimated share of the shingles of either text that both have, 0 to 1.
    Two texts without words are alike."""
    a, b = _comparable(one, two)
    both = F.size(F.array_intersect(a, b))
    return F.when((F.size(one) == 0) & (F.size(two) == 0), 1.0).otherwise(
        F.coalesce(F.try_divide(both, F.size(a) + F.size(b) - both), F.lit(0.0)))


def containment(one: Column, two: Column) -> Column:
    """Estimated share of the first text's shingles that the second has, 0 to 1."""
    a, b = _comparable(one, two)
    return F.when(F.size(one) == 0, 1.0).otherwise(F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.size(a)), F.lit(0.0)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a string of eight hexadecimal digits a hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")
