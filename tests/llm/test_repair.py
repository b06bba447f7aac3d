"""Cheapest conversation repairs against every possible repair. All messages are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from dimsmith.llm.repair import cheapest_edits, label_faults, repair_conversations, repair_digests

SCHEMA = "conv_id long, turn long, role string, text string, extra string"


def every_repair(codes):
    """Cost, edits and roles of all repairs that cost no more than deleting everything."""
    most = 2 * len(codes)

    def go(i, cost, edits, roles):
        if cost > most:
            return
        if i == len(codes):
            if re.fullmatch("(s?(ua)+)?", roles):
                yield cost, edits, roles
        else:
            code, late = codes[i], 5 * codes[i].isupper()
            yield from go(i + 1, cost + 2, edits + "D", roles)
            if code != "-":
                yield from go(i + 1, cost + late, edits + "K", roles + code.lower())
                for role in "ua":
                    yield from go(i + 1, cost + late + 1, edits + "R", roles + role)
        for role in "ua":
            yield from go(i, cost + 5, edits + "I", roles + role)

    return go(0, 0, "", "")


@pytest.mark.parametrize("length", range(6))
def test_repairs_are_the_first_of_the_cheapest(length):
    draw = random.Random(length)
    for _ in range(30):
        codes = "".join(draw.choice("suaxSUAX-uaua") for _ in range(length))
        assert cheapest_edits(codes) == min(every_repair(codes))[:2], codes


def test_long_conversations_take_proportional_work():
    cost, edits = cheapest_edits("s" + "uaUa-" * 20_000)
    assert len(edits) == 100_001 and cost == 110_000


def test_faults_and_repaired_messages(spark):
    rows = [(1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hi!", ""), (1, 2, "user", "Hello. ", ""), (1, 2, "user", "Hello. ", ""),
            (1, 4, "assistant", "\t", ""), (2, None, None, None, None), (3, 5, "assistant", "So", ""), (3, None, "user", "Well?", ""),
            (None, 1, "user", "Who?", ""), (None, 2, "tool", "Me.", "")]
    table = spark.createDataFrame(rows, SCHEMA)
    faults = {(r.conv_id, r.position): r.fault for r in label_faults(table).collect()}
    assert [faults[1, i] for i in range(1, 6)] == [None, None, None, "duplicate", "blank"]
    assert faults[2, 1] == "blank" and faults[3, 1] is None and faults[3, 2] == "truncated"
    got = {r.conv_id: r for r in repair_conversations(table).collect()}
    assert (got[1].edits, got[1].cost, got[1].gaps, got[1].illegal) == ("KKRDD", 5, 1, 2)
    assert [tuple(m) for m in got[1].messages] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello. ")]
    assert (got[2].edits, got[2].messages, got[2].gaps) == ("D", [], 0)
    assert (got[3].edits, got[3].cost, got[3].truncated) == ("DD", 4, 1)
    assert [tuple(m) for m in got[None].messages] == [("user", "Who?"), ("assistant", "Me.")]


def test_a_long_message_keeps_its_text_under_a_new_role(spark):
    long = "word " * 200_000 + "end."
    rows = [(1, i, role, text, "") for i, (role, text) in enumerate([("user", "Hi."), ("user", long), ("user", "Bye"), ("user", "Bye.")])]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert (found.cost, found.edits) == (5, "DKDR")
    assert [tuple(m) for m in found.messages] == [("user", long), ("assistant", "Bye.")]
    rows = [(1, 0, "system", "Well?", ""), (1, 1, "assistant", "Yes.", "")]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert (found.edits, [tuple(m) for m in found.messages]) == ("RK", [("user", "Well?"), ("assistant", "Yes.")])


def test_conversations_without_messages(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hi.", "")], SCHEMA)
    got = repair_digests(table, table.limit(0)).collect()
    assert [tuple(r) for r in got] == [(1, 0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())]
    assert repair_conversations(table.limit(0)).count() == 0
