"""Conversation repair equals a search through all edits."""

import hashlib
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from cartpulse.llm.conversations import END, GONE, TRUNCATED, cheapest_edits, conversation_audit, repair_conversations

ORDERS = ["", "s", *[s + "ua" * n for s in ("", "s") for n in range(1, 9)]]
ORDERS.remove("s")


def search(codes):
    """Least cost and first letters over every sound order of roles (dynamic
    programme over whole edit strings)."""
    best = None
    for order in ORDERS:
        ways = {0: (0, "")}  # roles placed -> cheapest edits so far
        for code in [*codes, END]:
            out = {}
            for at, (cost, letters) in ways.items():
                for inserted in range(len(order) - at + 1):
                    if "s" in order[at:at + inserted]:
                        break
                    done, c, t = at + inserted, cost + 3 * inserted, letters + "I" * inserted
                    if code == END:
                        moves = [(done, c, t)]
                    else:
                        moves = [(done, c + 4, t + "D")]
                        if code < GONE and done < len(order):
                            extra = 3 if code >= TRUNCATED else 0
                            if order[done] != "s":
                                moves.append((done + 1, c + 3 + extra, t + "R"))
                            if order[done] == "sua?"[code % 4]:
                                moves.append((done + 1, c + extra, t + "K"))
                    for place, c, t in moves:
                        out.setdefault(place, set()).add((c, t))
            ways = {place: min(found) for place, found in out.items()}
        if len(order) in ways:
            best = min(best or ways[len(order)], ways[len(order)])
    return best


def test_edits_are_the_cheapest_and_first():
    for n in range(4):
        for codes in product(range(12), repeat=n):
            if n < 3 or sum(codes) % 5 == 0:
                assert "".join(cheapest_edits(bytes([*codes, END]))) == search(codes)[1]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 1, 2, 2, 3, 5, 6, 9, 10]), max_size=9))
def test_longer_conversations(codes):
    assert "".join(cheapest_edits(bytes([*codes, END]))) == search(codes)[1]


def turns(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")


def test_repair_and_audit(spark):
    # made-up chat turns
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),       # sound
            (2, 0, "user", "One?"), (2, 1, "user", "Two?"), (2, 2, "assistant", "Yes."),                # two users
            (3, 3, "assistant", "Late."), (3, None, "user", "Early"), (3, 3, "assistant", "Late."),     # cut off, repeated
            (4, 5, None, None), (4, 9, "user", " \t\n"),                                                # nothing left
            (None, 0, "user", "Null id."), (5, 7, "tool", "x" * 100_000 + "!"), (5, 8, "assistant", "Done.")]
    repaired = repair_conversations(turns(spark, [(*r, "clash") for r in rows]))
    kept = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        kept.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    assert kept[1] == [("K", "system", "Be brief."), ("K", "user", "Hi!"), ("K", "assistant", "Hello.")]
    assert [e for e, _, _ in kept[2]] == ["K", "I", "K", "K"] and kept[2][1] == ("I", "assistant", "")
    assert [e for e, _, _ in kept[3]] == ["K", "K", "D"]
    assert [e for e, _, _ in kept[4]] == ["D", "D"]
    assert [(e, r) for e, r, _ in kept[None]] == [("K", "user"), ("I", "assistant")]
    assert [(e, r) for e, r, _ in kept[5]] == [("R", "user"), ("K", "assistant")]

    audit = {r.conv_id: r for r in conversation_audit(repaired).collect()}
    assert audit[3][1:8] == (0, 0, 1, 1, 1, 7, "KKD")
    assert audit[4][1:8] == (3, 2, 0, 0, 1, 8, "DD") and audit[4].repaired_sha256 == hashlib.sha256().hexdigest()
    assert audit[2].repaired_sha256 == hashlib.sha256(b"user:One?\nassistant:\nuser:Two?\nassistant:Yes.").hexdigest()


def test_long_conversation_in_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", "") for i in range(3_000) if i != 1_234]
        found = conversation_audit(repair_conversations(turns(spark, rows))).first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (found.gaps, found.illegal, found.cost, len(found.audit)) == (1, 1, 3, 3_000)


def test_empty_table(spark):
    assert conversation_audit(repair_conversations(turns(spark, []))).count() == 0
