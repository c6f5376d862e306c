"""Repair the order of turns in conversations.

A sound conversation may open with a system turn; user and assistant turns then
alternate and end with the assistant.  Turns are kept, given another role,
deleted or inserted at the least total cost.

How far a conversation has got is one of four states, so the cheapest way
through any stretch of turns is a vector of four costs.  Hirschberg's method
finds the edits: a vector computed forward from the start and one computed
backward from the end meet half-way, the best state there splits the problem in
two, and both halves are solved alike.  Only one byte a turn and a vector per
level are held, however long the conversation.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain, groupby
from math import inf
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .common import free_name

# States of a conversation: nothing yet, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {USER: "user", ASSISTANT: "assistant"}

# What edits cost: keep, give another role, delete, insert; and a kept turn that is cut off.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3

# A turn's byte: its role's initial, and whether it is whole, cut off or must go.
INITIALS, WHOLE, TRUNCATED, GONE = "sua?", 0, 4, 8
END = 12  # stands after the last turn

FAULTS = BLANK, DUPLICATE, CUT = "blank", "duplicate", "truncated"


def steps(code: int) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits that take each state to another across one turn:
    (cost, letters).  Inserted turns come before it."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for state in range(4):
        at = state
        for inserted in range(3):
            cost, letters = INSERT * inserted, "I" * inserted
            extra = CUT_OFF if TRUNCATED <= code < GONE else 0
            if code == END:
                ways = [(START, 0, "")] if at in (START, ASSISTANT) else []
            else:
                ways = [(at, DELETE, "D")]
                if code < GONE:
                    ways += [(to, REROLE + extra, "R") for role in "ua" if (to := NEXT[role].get(at))]
                    if to := NEXT.get(INITIALS[code % 4], {}).get(at):
                        ways.append((to, KEEP + extra, "K"))
            for to, more, letter in ways:
                found = (cost + more, letters + letter)
                best[state, to] = min(best.get((state, to), found), found)
            at = ASSISTANT if at == USER else USER
    return best


STEPS = [steps(code) for code in range(END + 1)]


def forward(codes: bytes, start: int) -> list[tuple[float, int]]:
    """For each state after these turns: the least cost, and the place of its
    edits among those of the four states in alphabetical order.

    The letters of one turn never begin those of another choice, so edits are
    ordered by the first turn at which they differ.
    """
    now = [(inf, 0)] * 4
    now[start] = (0, 0)
    for code in codes:
        best = [(inf, 0, "")] * 4
        for (one, two), (cost, letters) in STEPS[code].items():
            way = (now[one][0] + cost, now[one][1], letters)
            if way < best[two]:
                best[two] = way
        order = sorted(range(4), key=lambda s: best[s][1:])
        now = [(best[s][0], order.index(s)) for s in range(4)]
    return now


def backward(codes: bytes, end: int) -> list[float]:
    """For each state before these turns: the least cost to reach ``end``."""
    now = [inf] * 4
    now[end] = 0
    for code in reversed(codes):
        best = [inf] * 4
        for (one, two), (cost, _) in STEPS[code].items():
            best[one] = min(best[one], now[two] + cost)
        now = best
    return now


def cheapest_edits(codes: bytes, start: int = START, end: int = START) -> Iterator[str]:
    """The letters (I, D, K, R) of each turn, in order.  Of equally cheap
    edits, the alphabetically first."""
    if len(codes) == 1:
        yield STEPS[codes[0]][start, end][1]
        return
    half = len(codes) // 2
    there, back = forward(codes[:half], start), backward(codes[half:], end)
    middle = min(range(4), key=lambda s: (there[s][0] + back[s], there[s][1]))
    yield from cheapest_edits(codes[:half], start, middle)
    yield from cheapest_edits(codes[half:], middle, end)


def edit_turns(edits: Iterable[str], turns: Iterable[tuple]) -> Iterator[tuple]:
    """Apply each turn's letters to turns (turn, old_role, text, fault).  Gives
    (turn, role, text, edit, old_role, fault)."""
    state = START
    for letters, (turn, old_role, text, fault) in zip(edits, chain(turns, [(None, None, None, None)])):
        for edit in letters:
            role = old_role
            if edit in "IR":
                state = ASSISTANT if state == USER else USER
                role = ROLES[state]
            elif edit == "K":
                state = NEXT[role[0]][state]
            yield (None, role, "", edit, None, None) if edit == "I" else (turn, role, text, edit, old_role, fault)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*[column.to_pylist() for column in batch.columns]) for batch in batches)


def in_batches(rows: Iterable[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size; ``text`` is the place of the long column."""
    full: list[tuple] = []
    held = 0
    for row in rows:
        full.append(row)
        held += len(row[text])
        if held > 1 << 20 or len(full) == 4096:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*full), schema)], schema=schema)
            full, held = [], 0
    if full:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*full), schema)], schema=schema)


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Repair every conversation: a row per turn, deleted and inserted ones
    included, with the conversation's id, place (from 0), turn, role, text,
    edit (K kept, R given another role, D deleted, I inserted), old_role and
    fault.

    Turns are read by number, null first, and those of one number by role.  The
    first fault of a turn counts: blank (nothing but white space), duplicate
    (an earlier turn has its role and text) or truncated (it does not end in a
    full stop, exclamation or question mark).  Blank and duplicate turns go.
    Roles are told by their first letter.  Null roles and texts are read as
    empty ones, inserted turns have no number, and a null id is a conversation
    of its own.  An empty table gives an empty result; other columns are left
    out.

    A conversation is read twice by one task: first a few bytes of each turn,
    then the texts, a batch at a time.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    code = (F.when(F.substring(role, 1, 1).isin(*"sua"), F.instr(F.lit(INITIALS), F.substring(role, 1, 1)) - 1).otherwise(3)
            + F.when(last == "", GONE).when(last.isin(*".!?"), WHOLE).otherwise(TRUNCATED))
    coded = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), role.alias("old_role"), text.alias("text"),
                         F.xxhash64(role, text).alias("hash"), code.cast("int").alias("code"))
    twice = (coded.withColumn("reading", F.explode(F.array(F.lit(0), F.lit(1))))
                  .withColumn("text", F.when(F.col("reading") == 1, F.col("text"))))
    # Whole partitions go to Python: a call per conversation would cost more than its repair.
    ordered = (twice.repartition("conv").sortWithinPartitions("conv", "reading", F.col("turn").asc_nulls_first(), "old_role", "hash")
                    .select("conv", "reading", "code", "hash", "turn", "old_role", "text"))
    schema = StructType([coded.schema["conv"], *StructType.fromDDL(
        "place long, turn long, role string, text string, edit string, old_role string, fault string")])

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
        known: dict[bytes, list[str]] = {}  # edits of short conversations, most of which are alike
        for conv, turns in groupby(rows, itemgetter(0)):
            codes, hashes = bytearray(), array("q")
            for first in turns:
                if first[1]:
                    break
                codes.append(first[2])
                hashes.append(first[3])
            new = bytearray(len(codes))
            for at in np.unique(hashes, return_index=True)[1]:
                new[at] = 1
            faults = [BLANK if c >= GONE else DUPLICATE if not n else CUT if c >= TRUNCATED else None for c, n in zip(codes, new)]
            key = bytes(c if n else c % 4 + GONE for c, n in zip(codes, new)) + bytes([END])
            edits = known.get(key)
            if edits is None:
                edits = cheapest_edits(key)
                if len(key) <= 32 and len(known) < 10_000:
                    edits = known[key] = list(edits)
            texts = ((turn, role, text, fault) for (*_, turn, role, text), fault in zip(chain([first], turns), faults))
            for place, row in enumerate(edit_turns(edits, texts)):
                yield conv, place, *row

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(repaired(rows_of(batches)), arrow_schema, 4)

    arrow_schema = to_arrow_schema(schema)
    out = ordered.mapInArrow(repair, schema)
    return out.withColumnRenamed("conv", free_name(out.drop("conv"), conv_col))


def conversation_audit(repaired: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """A row per conversation from the turns of ``repair_conversations``.

    gaps counts turn numbers that are missing; blank, duplicate and truncated
    turns by their fault; illegal neighbours that may not follow each other;
    cost adds up the edits, audit is their letters in order and
    repaired_sha256 the digest of the repaired turns as lines ``role:text``.
    """
    fields = [conv_col, "turn", "role", "text", "edit", "old_role", "fault"]
    ordered = repaired.repartition(conv_col).sortWithinPartitions(conv_col, "place").select(*fields)
    price = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}
    schema = StructType([repaired.schema[conv_col], *StructType.fromDDL(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")])

    def audited(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, turns in groupby(rows, itemgetter(0)):
            gaps = illegal = cost = 0
            faults, letters, digest = dict.fromkeys(FAULTS, 0), [], sha256()
            before = last = None
            between = ""
            for _, turn, role, text, edit, old_role, fault in turns:
                letters.append(edit)
                cost += price[edit] + CUT_OFF * (fault == CUT and edit != "D")
                if edit != "D":
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
                if edit == "I":
                    continue
                if fault:
                    faults[fault] += 1
                initial = old_role[:1]
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if turn is not None and turn != last:
                    gaps += 0 if last is None else turn - last - 1
                    last = turn
            yield conv, gaps, *faults.values(), illegal, cost, "".join(letters), digest.hexdigest()

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(audited(rows_of(batches)), arrow_schema, 7)

    arrow_schema = to_arrow_schema(schema)
    return ordered.mapInArrow(audit, schema)
