"""Repair of broken conversations: the cheapest edits that give a well-formed exchange.

A well-formed conversation is an optional system turn and then pairs of user
and assistant turns.  A Viterbi search over the turns keeps one survivor, the
cheapest list of edits, for each state of that form.  Survivors share their
edits in a backpointer tree whose branches count their uses.  As soon as all
survivors agree on an edit it is emitted and forgotten, so a long
conversation needs memory only for the turns that are still open.

Texts take no part in the search.  Its tasks read a turn's place, initial and
fault, one conversation after another as a stream.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.storage import placed

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# States: nothing kept yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The role that a new or re-roled turn gets in each state, and the state after it.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
COMPLETE = (START, ASSISTANT)
# What going on from a state can save at most, compared with going on after an assistant turn.
HEAD_START = {START: DELETE, SYSTEM: 0, USER: INSERT, ASSISTANT: 0}

_SPACE = r"\x20\x09-\x0D"


class Branch:
    """Edits that all survivors above have in common; ``uses`` counts the survivors and branches that rest on it."""

    __slots__ = ("edits", "parent", "uses")

    def __init__(self, parent: Branch | None, edits: bytes):
        self.parent, self.edits, self.uses = parent, bytearray(edits), 1


class Repair:
    """The search over one conversation.  Edits: K keep, R re-role, D delete, I insert."""

    def __init__(self) -> None:
        self.root = Branch(None, b"")
        self.survivors = {START: (0, self.root)}

    def add(self, initial: str, fault: str | None) -> bytes:
        """Take the next turn; returns edits that have become certain."""
        best: dict[int, tuple[int, Branch, bytes]] = {}
        broken = TRUNCATED if fault == "truncated" else 0
        for state, (cost, tip, edits) in self._with_inserts().items():
            self._offer(best, state, (cost + DELETE, tip, edits + b"D"))
            if fault in (None, "truncated"):
                role, after = NEXT[state]
                self._offer(best, after, (cost + REROLE + broken, tip, edits + b"R"))
                if initial == role[0]:
                    self._offer(best, after, (cost + broken, tip, edits + b"K"))
                elif initial == "s" and state == START:
                    self._offer(best, SYSTEM, (cost + broken, tip, edits + b"K"))
        # From any state, an assistant turn is at most two inserts away; what can't catch up with that is dropped.
        reach = min(cost + {ASSISTANT: 0, USER: INSERT}.get(state, 2 * INSERT) for state, (cost, _, _) in best.items())
        return self._settle({s: x for s, x in best.items() if x[0] <= reach + HEAD_START[s]})

    def finish(self) -> bytes:
        """The remaining edits."""
        best: dict[int, tuple[int, Branch, bytes]] = {}
        for state, path in self._with_inserts().items():
            if state in COMPLETE:
                self._offer(best, ASSISTANT, path)
        return self._settle(best)

    def _with_inserts(self) -> dict[int, tuple[int, Branch, bytes]]:
        paths = {state: (cost, tip, b"") for state, (cost, tip) in self.survivors.items()}
        for _ in range(3):
            for state, (cost, tip, edits) in list(paths.items()):
                self._offer(paths, NEXT[state][1], (cost + INSERT, tip, edits + b"I"))
        return paths

    def _offer(self, best: dict[int, tuple[int, Branch, bytes]], state: int, path: tuple[int, Branch, bytes]) -> None:
        """Keep the cheaper path to a state, of equals that whose edits come first in ASCII order."""
        old = best.get(state)
        if old is None or path[0] < old[0] or (path[0] == old[0] and self._first(path, old)):
            best[state] = path

    @staticmethod
    def _first(a: tuple[int, Branch, bytes], b: tuple[int, Branch, bytes]) -> bool:
        """Whether the edits of ``a`` come first.

        Both are followed down to the branch where they part.  From there the
        edits are compared; neither list can be the other's beginning, as
        that would cost less.
        """
        if a[1] is b[1]:
            return a[2] < b[2]
        above = []
        for tip in (a[1], b[1]):
            line = [tip]
            while line[-1].parent:
                line.append(line[-1].parent)
            above.append(line[::-1])
        return next(x.edits < y.edits for x, y in zip(*above) if x is not y)

    def _settle(self, best: dict[int, tuple[int, Branch, bytes]]) -> bytes:
        """Make ``best`` the survivors; returns the edits they all share and forgets them."""
        heirs: dict[int, int] = {}
        for _, tip, _ in best.values():
            heirs[id(tip)] = heirs.get(id(tip), 0) + 1
        for _, tip in self.survivors.values():
            tip.uses = heirs.get(id(tip), 0)
            while tip.parent and not tip.uses:
                tip = tip.parent
                tip.uses -= 1
        self.survivors = {}
        for state, (cost, tip, edits) in best.items():
            if heirs[id(tip)] > 1:
                tip = Branch(tip, edits)
            else:
                tip.edits += edits
            self.survivors[state] = cost, tip
        for _, tip in self.survivors.values():  # a branch that only one other rests on is joined with it
            while tip.parent:
                below = tip.parent
                if below.uses == 1:
                    below.edits += tip.edits
                    tip.edits, tip.parent = below.edits, below.parent
                    if below is self.root:
                        self.root = tip
                else:
                    tip = below
        shared = bytes(self.root.edits)
        self.root.edits.clear()
        return shared


def turn_faults(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, ``initial`` and first ``fault`` of every turn: blank, duplicate, truncated or null."""
    text = F.col("text")
    first = rows.groupBy("conv_id", "role", F.md5("text")).agg(F.min("place").alias("place")).select(
        "place", F.lit(True).alias("first"))
    fault = (F.when(~text.rlike(f"[^{_SPACE}]"), "blank").when(F.col("first").isNull(), "duplicate")
             .when(~text.rlike(rf"[.!?][{_SPACE}]*\z"), "truncated"))
    return rows.join(first, "place", "left").select(
        "conv_id", "place", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))


def find_edits(faults: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation in ``faults``, in order.

    Columns: ``conv_id``, ``step`` (from 0), ``place`` (negative for an inserted turn), ``edit``,
    ``new_role`` (null if kept or deleted), ``fault``, ``cost`` and ``illegal`` (the turn can't follow the one before).
    """
    schema = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("place", pa.int64()), ("edit", pa.string()),
                        ("new_role", pa.string()), ("fault", pa.string()), ("cost", pa.int64()), ("illegal", pa.bool_())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        repair, conversation = None, None

        def emit(edits: bytes) -> None:
            nonlocal step, state, last
            for edit in edits.decode():
                if edit == "I":
                    role, state = NEXT[state]
                    out.append((conversation, step, -1 - last, edit, role, None, INSERT, False))
                else:
                    last, initial, fault, illegal = waiting.popleft()
                    cost, role = (DELETE, None) if edit == "D" else (TRUNCATED if fault else 0, None)
                    if edit == "R":
                        cost, role = cost + REROLE, NEXT[state][0]
                    if edit != "D":
                        state = SYSTEM if edit == "K" and initial == "s" else NEXT[state][1]
                    out.append((conversation, step, last, edit, role, fault, cost, illegal))
                step += 1

        def rows() -> pa.RecordBatch:
            done = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
            out.clear()
            return done

        for batch in batches:
            for conv_id, place, initial, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "initial", "fault"))):
                if repair is None or conv_id != conversation:
                    if repair:
                        emit(repair.finish())
                    repair, conversation, waiting = Repair(), conv_id, deque()
                    step, state, last, before = 0, START, place, None
                illegal = before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                waiting.append((place, initial, fault, illegal))
                emit(repair.add(initial, fault))
                if len(out) >= 10_000:
                    yield rows()
        if repair:
            emit(repair.finish())
        if out:
            yield rows()

    return (faults.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(search, "conv_id long, step long, place long, edit string, new_role string, fault string, "
                                "cost long, illegal boolean"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair ``turns`` (conv_id, turn, role, text), one row each, in the order of ``step``.

    ``turn``, ``role`` and ``text`` are those after the edit; all rows but those with edit D form the
    repaired conversation.  ``fault``, ``cost`` and ``illegal`` are described in ``find_edits``.

    Turns are ordered by ``turn`` (null first), then role and text; a repeated row is a duplicate turn.
    A null role or text counts as empty, a null conv_id names one conversation.  Other columns are
    dropped.  Without turns there are no edits.
    """
    rows = placed(turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                               F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")),
                  "conv_id", "turn", "role", "text")
    edits = find_edits(turn_faults(rows))
    return edits.join(rows.drop("conv_id"), "place", "left").select(
        "conv_id", "step", "edit", "fault", "cost", "illegal", "turn", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``.

    Columns: ``conv_id``, ``gaps`` (missing turn numbers), the numbers of ``blank``, ``duplicate``, ``truncated``
    and ``illegal`` turns, ``cost``, ``audit`` (the edits' initials) and ``repaired_sha256`` of the repaired
    turns, each as ``role:text``, joined by line breaks.  A task reads conversations as a stream.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in counts],
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])
    used = ["conv_id", "edit", "fault", "cost", "illegal", "turn", "role", "text"]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict | None = None

        def report() -> pa.RecordBatch:
            row = total | {"audit": total["audit"].decode(), "repaired_sha256": total["digest"].hexdigest()}
            return pa.RecordBatch.from_pylist([{f.name: row[f.name] for f in schema}], schema)

        for batch in batches:
            for conv_id, edit, fault, cost, illegal, turn, role, text in zip(*(batch[c].to_pylist() for c in used)):
                if total is None or total["conv_id"] != conv_id:
                    if total:
                        yield report()
                    total = {"conv_id": conv_id, "audit": bytearray(), "digest": hashlib.sha256(), "turn": None, "kept": False}
                    total |= dict.fromkeys(counts, 0)
                total["audit"] += edit.encode()
                total["cost"] += cost
                total["illegal"] += illegal
                if fault:
                    total[fault] += 1
                if turn is not None:
                    if total["turn"] is not None and turn > total["turn"]:
                        total["gaps"] += turn - total["turn"] - 1
                    total["turn"] = turn
                if edit != "D":
                    total["digest"].update(("\n" if total["kept"] else "").encode() + f"{role}:{text}".encode())
                    total["kept"] = True
        if total:
            yield report()

    return (edits.select("step", *used).repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(
        fold, "conv_id long, " + ", ".join(f"{c} long" for c in counts) + ", audit string, repaired_sha256 string"))
