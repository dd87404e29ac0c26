"""Repairs against all possible edits; the conversations are made up for the test."""

import hashlib
import itertools
import re
from random import Random

from cabflow.llm.conversation_repair import Repair, repair_conversations, repair_report


def all_repairs(turns):
    """(cost, edits, roles) of every way to edit a few turns (initial, fault) that gives a well-formed conversation."""
    found = []
    for inserts in itertools.product(range(3), repeat=len(turns) + 1):
        for edits in itertools.product("DKR", repeat=len(turns)):
            if any(e != "D" and f in ("blank", "duplicate") for e, (_, f) in zip(edits, turns)):
                continue
            options, audit, cost = [], "I" * inserts[0], 5 * sum(inserts)
            options += ["ua"] * inserts[0]
            for edit, (initial, fault), more in zip(edits, turns, inserts[1:]):
                audit += edit + "I" * more
                cost += {"D": 2, "K": 0, "R": 1}[edit] + (5 if fault == "truncated" and edit != "D" else 0)
                options += ([] if edit == "D" else [initial or "-"] if edit == "K" else ["ua"]) + ["ua"] * more
            for roles in itertools.product(*options):
                if re.fullmatch("(s?(ua)+)?", "".join(roles)):
                    found.append((cost, audit, "".join(roles)))
    return min(found)


def test_search_finds_the_cheapest_first_repair():
    random = Random(3)
    for _ in range(60):
        turns = [(random.choice(["s", "u", "u", "a", "a", ""]), random.choice([None, None, None, "blank", "truncated"]))
                 for _ in range(random.randint(0, 3))]
        repair = Repair()
        edits = b"".join([*(repair.add(*t) for t in turns), repair.finish()]).decode()
        assert edits == all_repairs(turns)[1], turns


def test_long_conversations_are_decided_on_the_way():
    repair, waiting = Repair(), 0
    for i in range(3000):
        waiting += 1 - len(repair.add("ua"[i % 2], None).replace(b"I", b""))
        assert waiting <= 3
    repair = Repair()  # which of these stay is open to the end
    edits = b"".join([*(repair.add("u", None) for _ in range(20001)), repair.finish()])
    assert edits == b"D" + b"KR" * 10000


def report(turns):
    return {r.conv_id: r for r in repair_report(repair_conversations(turns)).collect()}


def test_faults_and_result(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Yes."), (1, 4, "assistant", "Yes."),
        (1, 5, "user", " \n"), (1, 6, "user", "And then"), (1, None, "user", None),
        (None, 0, "user", "Who?"), (None, 1, "user", "Me! \t"), (2, 3, None, "\xa0"), (3, None, "user", ""),
    ]
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id long, turn long, role string, text string, edit string, place int")
    got = report(turns.repartition(4))
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost) == (2, 2, 1, 1, 3, 8)
    assert one.audit == "DKKKDDD"
    assert one.repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hi.\nassistant:Yes.").hexdigest()
    assert (got[None].audit, got[None].cost, got[None].illegal) == ("KR", 1, 1)
    assert got[None].repaired_sha256 == hashlib.sha256(b"user:Who?\nassistant:Me! \t").hexdigest()
    assert (got[2].audit, got[2].truncated, got[3].audit, got[3].gaps) == ("D", 1, "D", 0)
    assert got[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert repair_report(repair_conversations(turns.limit(0))).count() == 0
