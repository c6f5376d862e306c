"""Pack documents into training sequences of a fixed number of tokens.

Longer documents are cut into full sequences and one shorter piece.  Shorter
pieces are dealt into groups; in each group they are placed best fit first,
and a local search then exchanges one piece for one, two for one, or moves
pieces between underfull sequences.  Every step makes full sequences fuller
and empty ones emptier (the sum of squared fills grows), until sequences drop
out.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import free_name, order_key, read_documents, settle, text_of

CAPACITY = 2048
END_OF_TEXT = 0
GROUP_PIECES = 16_384

# How a byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def byte_ranks(tokenizer_json: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The vocabulary of a byte-level BPE tokenizer file as ranks of byte
    strings, and its added tokens, which are read as one id wherever a text
    holds them.  Ids must follow the order of merges."""
    model = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    return {bytes(letters[c] for c in word): i for word, i in model["model"]["vocab"].items() if word not in special}, special


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, text_col: str = "text") -> DataFrame:
    """Tokenize every text and cut it into pieces of at most ``capacity``.

    Returns the other columns of ``docs`` with piece (from 0), start, length,
    ids_crc32 and ids (unsigned 32-bit little-endian).  A document's ids end
    with END_OF_TEXT.  Only its first piece may be shorter than the capacity.
    """
    new = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "ids": pa.binary()}
    keep = [c for c in docs.columns if c not in (text_col, *new)]
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    vocabulary = docs.sparkSession.sparkContext.broadcast((*byte_ranks(tokenizer_json), tokenizer_json))  # bounded by the vocabulary

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        from tokenizers import Tokenizer

        ranks, special, tokenizer_json = vocabulary.value
        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

        def encode(text: str) -> list[int]:
            try:
                return encoding.encode(text, allowed_special="all")
            except ValueError:  # very long runs of white space are beyond its regular expressions
                return Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows, out = batch.slice(at, 500), [], [[] for _ in new]
                for i, text in enumerate(part.column(part.num_columns - 1)):
                    ids = np.array([*encode(text.as_py()), END_OF_TEXT], dtype="<u4")
                    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                    for piece, end in enumerate(ends):
                        start = max(0, end - capacity) if piece else 0
                        rows.append(i)
                        cut_ids = ids[start:end].tobytes()
                        for column, value in zip(out, (piece, start, end - start, zlib.crc32(cut_ids), cut_ids)):
                            column.append(value)
                kept = [c.take(pa.array(rows, pa.int64())) for c in part.columns[:-1]]
                made = [pa.array(v, t) for v, t in zip(out, new.values())]
                yield pa.RecordBatch.from_arrays([*kept, *made], [*keep, *new])

    schema = "".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}, " for f in docs.select(*keep).schema)
    return docs.select(*keep, text_of(text_col).alias("tokenized_text")).mapInArrow(
        cut, schema + "piece int, start long, length long, ids_crc32 long, ids binary")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[list[list[int]], list[int]]:
    """Place pieces, longest first, where the least room is left over."""
    bins, free, by_free = [], [], [[] for _ in range(capacity + 1)]
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        room = next((f for f in range(size, capacity) if by_free[f]), None)
        if room is None:
            b, room = len(bins), capacity
            bins.append([])
            free.append(capacity)
        else:
            b = by_free[room].pop()
        bins[b].append(i)
        free[b] = room - size
        by_free[room - size].append(b)
    return bins, free


def local_search(lengths: np.ndarray, capacity: int, bins: list[list[int]], free: list[int]) -> None:
    """Empty sequences by moving and exchanging pieces; changes its arguments.

    Goes through the underfull sequences, emptiest first, and gives their
    pieces to fuller ones as long as the sum of squared fills grows.  Ends
    when a pass empties none or the free room is less than a sequence.
    """
    where = np.empty(len(lengths), dtype=np.int64)
    for b, items in enumerate(bins):
        where[items] = b
    room = np.array(free, dtype=np.int64)

    def hand_over(give: list[int], take: int | None, donor: int, to: int) -> None:
        delta = int(sum(lengths[i] for i in give)) - (int(lengths[take]) if take is not None else 0)
        for i in give:
            bins[donor].remove(i)
            bins[to].append(i)
            where[i] = to
        if take is not None:
            bins[to].remove(take)
            bins[donor].append(take)
            where[take] = donor
        room[donor] += delta
        room[to] -= delta

    def improve(donor: int) -> bool:
        fill = capacity - room[donor]
        open_ = (room > 0) & (room < capacity) & (capacity - room >= fill)
        open_[donor] = False
        for i in sorted(bins[donor], key=lambda i: -lengths[i]):  # move one
            fits = np.where(open_ & (room >= lengths[i]), room, capacity + 1)
            if fits[to := int(fits.argmin())] <= capacity:
                hand_over([i], None, donor, to)
                return True
        others = np.flatnonzero(open_[where])
        if not len(others):
            return False
        sizes, rooms, items = lengths[others], room[where[others]], bins[donor]
        for give in [[i] for i in items] + [[i, j] for k, i in enumerate(items) for j in items[:k]]:
            gain = int(lengths[give].sum()) - sizes
            gain = np.where((gain > 0) & (gain <= rooms), gain, 0)
            if gain[best := int(gain.argmax())]:
                hand_over(give, int(others[best]), donor, int(where[others[best]]))
                return True
        return False

    emptied = True
    while emptied:
        emptied = False
        for donor in np.argsort(-room, kind="stable").tolist():
            if not 0 < room[donor] < capacity:
                continue
            if room[room < capacity].sum() < capacity:
                return
            while bins[donor] and improve(donor):
                pass
            emptied |= not bins[donor]


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to settled ``pieces`` with a length of 1 to
    ``capacity``.  Sequences hold no gap.  Only lengths are gathered to be
    packed; the other columns are joined to their places afterwards."""
    groups = max(1, -(-pieces.count() // group_pieces))
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    key = free_name(pieces, "piece_key")
    spread = F.floor(order_key(*[c for c in columns if c != "ids"]) % groups).cast("long")
    keyed = pieces.select(*columns, F.monotonically_increasing_id().alias(key))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins, free = best_fit(lengths, capacity)
        local_search(lengths, capacity, bins, free)
        sequence, offset = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
        for number, items in enumerate(b for b in bins if b):
            sequence[items] = number
            offset[items] = np.cumsum([0, *lengths[items[:-1]]])
        first = int(rows["piece_group"].iloc[0]) << 32
        return rows[[key]].assign(sequence_id=first + sequence, offset=offset)

    places = (keyed.select(key, "length", spread.alias("piece_group")).groupBy("piece_group")
                   .applyInPandas(pack, f"{key} long, sequence_id long, offset long"))
    return keyed.join(places, key).drop(key)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, text_col: str = "text") -> DataFrame:
    """Place all documents in sequences of at most ``capacity`` tokens.

    Returns, per piece, the other columns of ``docs`` with piece, start,
    length, ids_crc32, ids, sequence_id and offset.  The ids of a sequence's
    pieces, in the order of offset, are the sequence.  Null and empty texts
    hold only the end mark.  Repeated rows are packed as documents of their
    own.  An empty table gives an empty result.
    """
    return pack_pieces(settle(token_pieces(docs, tokenizer_file, capacity, text_col)), capacity)


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level tokenizer in ``folder``, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places of all documents in sequences of 2048 tokens, with checksums
    instead of ids."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return pack_documents(docs, tokenizer_path()).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
