import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cartpulse.llm.packing import best_fit, local_search, pack_documents, token_pieces, tokenizer_path

from .conftest import SCHEMA, frame


def test_pieces_hold_the_tokenizers_ids_without_gaps(spark, odd_texts):
    texts = odd_texts + ["it's  we'll \n\n  x<|endoftext|>y ", "a \n<|endoftext|><|endoftext|> b <|endoftext", "naïve 東京 123,456 ---"]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    want = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in texts]
    rows = pack_documents(frame(spark, texts), tokenizer_path(), capacity=512).collect()
    ends, places = defaultdict(int), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = want[r.doc_id][r.start:r.start + r.length]
        assert r.start == ends[r.doc_id] and r.ids_crc32 == zlib.crc32(ids.tobytes()) and r.ids == ids.tobytes()
        assert r.piece == 0 or r.length == 512
        ends[r.doc_id] += r.length
        places[r.sequence_id].append((r.offset, r.length))
    assert [ends[i] for i in range(len(texts))] == [len(w) for w in want]
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 512


def test_packing_stage_ends_in_training_sequences(spark):
    """Repeated ids with different texts, as a mix of sources has them."""
    texts = ["one two three", "four five " * 700, "six"]
    docs = frame(spark, texts).withColumn("doc_id", F.lit(1))
    rows = corpus_pipeline.pack(spark, docs, "").collect()
    sequences = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        sequences[r.sequence_id] += r.ids
    text = Tokenizer.from_file(tokenizer_path()).decode(np.frombuffer(b"".join(sequences.values()), "<u4"))
    assert sorted(text.split("!")) == ["", *sorted(texts)]  # the end mark is read as "!"


@pytest.mark.parametrize("low,high", [(1, 100), (20, 60), (45, 55), (34, 100)])
def test_local_search_never_needs_more_sequences(low, high):
    lengths = np.random.default_rng(low).integers(low, high, 400)
    bins, free = best_fit(lengths, 100)
    before = len(bins)
    local_search(lengths, 100, bins, free)
    used = [b for b in bins if b]
    assert len(used) <= before
    assert sorted(i for b in used for i in b) == list(range(400))
    assert max(lengths[b].sum() for b in used) <= 100


def test_local_search_empties_a_sequence():
    lengths = np.array([60, 30, 50, 40, 10, 10])
    bins = [[0, 1], [2, 3], [4, 5]]
    local_search(lengths, 100, bins, [10, 10, 80])
    assert sum(bool(b) for b in bins) == 2


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_path()).count() == 0


def test_very_long_blank_runs(spark):
    """Ids equal those of the tokenizer itself, wherever the text is blank."""
    text = " " * 2_000_000 + "a b"
    ids = b"".join(r.ids for r in token_pieces(frame(spark, [text]), tokenizer_path()).orderBy("piece").collect())
    assert np.frombuffer(ids, "<u4").tolist() == [*Tokenizer.from_file(tokenizer_path()).encode(text, add_special_tokens=False).ids, 0]
