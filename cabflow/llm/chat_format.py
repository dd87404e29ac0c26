"""Chat formatting: reply trees become training conversations with a loss mask.

Messages that answer one another form trees.  Every way from a root to a leaf
is a possible conversation; the ways of a tree are ranked by the mean score
of their messages, and the best are written as one text each.  Ancestors are
found by self-joins that double the distance each time, so a tree of n levels
takes about log2(n) joins.

A turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``.  Control strings inside a role or text, those of other
templates too, get a backslash after their first character, and one more if
they had some already, so they can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.storage import written

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
CONTROL = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]"]
# A formatted text goes on in another part beyond this many characters.
PART = 1 << 20

_ANY = "|".join(re.escape(c[1:]) for c in sorted(CONTROL, key=len, reverse=True))
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_ANY})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_ANY})")


def escape(text: str) -> str:
    """``text`` without control strings."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2", text)


def ancestors(messages: DataFrame) -> list[DataFrame]:
    """For distances 1, 2, 4, ...: ``node``, its ancestor ``up`` so far away, and the ``score`` of the nodes below ``up``.

    The last table is empty.  ``messages`` has ``node``, ``parent`` and ``score``.
    """
    known = messages.select("node", "score", F.col("parent").alias("up")).where("up is not null")
    # A parent that isn't among the messages ends the way like none.
    known = written(known.join(messages.select(F.col("node").alias("up")), "up", "left_semi").select("node", "up", "score"), "replies")
    tables = [known]
    while not known.isEmpty():
        above = known.select(F.col("node").alias("up"), F.col("up").alias("further"), F.col("score").alias("more"))
        known = written(known.join(above, "up").select(
            "node", F.col("further").alias("up"), (F.col("score") + F.col("more")).alias("score")), "ancestors")
        tables.append(known)
    return tables


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best ways from root to leaf of every tree: ``path`` (its leaf), ``node`` and ``from_leaf``.

    ``messages`` has ``tree``, ``node`` (unique), ``parent`` and ``score`` (null: 0).  Ways are ranked by mean
    score, ties by the smaller leaf.
    """
    own = messages.select("tree", "node", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    tables = ancestors(own)
    answered = tables[0].select(F.col("up").alias("node")).distinct()
    ways = own.join(answered, "node", "left_anti").select(
        "tree", F.col("node").alias("path"), F.col("node").alias("top"), F.lit(0.0).alias("total"), F.lit(1).cast("long").alias("length"))
    # From each leaf up to its root, the longest distances first.
    for power, table in reversed(list(enumerate(tables[:-1]))):
        step = table.select(F.col("node").alias("top"), "up", "score")
        ways = ways.join(step, "top", "left").select(
            "tree", "path", F.coalesce("up", "top").alias("top"), (F.col("total") + F.coalesce("score", F.lit(0.0))).alias("total"),
            (F.col("length") + F.when(F.col("up").isNull(), 0).otherwise(1 << power)).alias("length"))
    roots = own.select(F.col("node").alias("top"), F.col("score").alias("last"))
    order = Window.partitionBy("tree").orderBy(F.desc("mean"), "path")
    chosen = (ways.join(roots, "top").withColumn("mean", (F.col("total") + F.col("last")) / F.col("length"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches))
    nodes = written(chosen.select("path", F.col("path").alias("node"), F.lit(0).cast("long").alias("from_leaf")), "chosen-leaves")
    for power, table in enumerate(tables[:-1]):
        higher = nodes.join(table, "node").select("path", F.col("up").alias("node"), (F.col("from_leaf") + (1 << power)).alias("from_leaf"))
        nodes = written(nodes.unionByName(higher), "chosen-nodes")
    return nodes


def format_chats(messages: DataFrame, branches: int = 1, part_size: int = PART) -> DataFrame:
    """Format the best conversations of every reply tree.

    ``messages`` has ``tree``, ``node`` (unique), ``parent`` (null for a root), ``score``, ``role`` and ``text``;
    a null role or text counts as empty, other columns are dropped.  Returns ``tree``, ``path`` (the leaf),
    ``part``, ``formatted`` and ``loss``: where assistant texts start and end in ``formatted``, in characters.
    A conversation is one row unless it is longer than ``part_size``; then it goes on in the next part,
    between two turns.  A null tree is a tree; without messages there are no rows.
    """
    turns = best_paths(messages, branches).join(messages.select("tree", "node", "role", "text"), "node")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, part, texts, loss, size = None, 0, [], [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"tree": now[0], "path": now[1], "part": part, "formatted": "".join(texts),
                                                "loss": loss}], schema)

        for batch in batches:
            for tree, path, role, text in zip(*(batch[c].to_pylist() for c in ("tree", "path", "role", "text"))):
                if now is not None and (now != (tree, path) or size >= part_size):
                    yield row()
                    part, texts, loss, size = part + 1 if now == (tree, path) else 0, [], [], 0
                now = tree, path
                # A role stands on one line.
                head = OPEN + escape((role or "").replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
                body = escape(text or "")
                if role == "assistant":
                    loss.append({"start": size + len(head), "end": size + len(head) + len(body)})
                texts += [head, body, CLOSE]
                size += len(head) + len(body) + len(CLOSE)
        if now is not None:
            yield row()

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("tree", pa.int64()), ("path", pa.int64()), ("part", pa.int32()), ("formatted", pa.string()),
                        ("loss", pa.list_(span))])
    return (turns.select(F.col("tree").cast("long").alias("tree"), "path", "from_leaf", "role", "text")
            .repartition("path").sortWithinPartitions("path", F.desc("from_leaf"))
            .mapInArrow(write, "tree long, path long, part int, formatted string, loss array<struct<start: long, end: long>>"))


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a formatted text."""
    for turn in formatted.split(OPEN)[1:]:
        head, _, body = turn.partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(head))
        yield role, unescape(body[:-len(CLOSE)])


def chat_report(chats: DataFrame) -> DataFrame:
    """What ``format_chats`` wrote, read back: one row per conversation.

    Columns: ``tree``, ``path``, ``n_turns``, ``turns_sha256`` (of each turn's role, line break, text, line break),
    ``loss_chars`` and ``loss_sha256`` (all text under the loss mask), and ``formatted_chars``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None

        def row() -> pa.RecordBatch:
            done = total | {"turns_sha256": total["turns"].hexdigest(), "loss_sha256": total["loss"].hexdigest()}
            return pa.RecordBatch.from_pylist([{f.name: done[f.name] for f in schema}], schema)

        for batch in batches:
            for chat in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                if total is None or total["path"] != chat["path"]:
                    if total:
                        yield row()
                    total = {"tree": chat["tree"], "path": chat["path"], "n_turns": 0, "turns": hashlib.sha256(),
                             "loss_chars": 0, "loss": hashlib.sha256(), "formatted_chars": 0}
                for role, text in read_turns(chat["formatted"]):
                    total["n_turns"] += 1
                    total["turns"].update(f"{role}\n{text}\n".encode())
                for span in chat["loss"]:
                    text = unescape(chat["formatted"][span["start"]:span["end"]])
                    total["loss_chars"] += len(text)
                    total["loss"].update(text.encode())
                total["formatted_chars"] += len(chat["formatted"])
        if total:
            yield row()

    schema = pa.schema([("tree", pa.int64()), ("path", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return (chats.repartition("path").sortWithinPartitions("path", "part").mapInArrow(
        read, "tree long, path long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))


def as_replies(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, place, role, text) as messages that each answer the one before."""
    before = F.lag("place").over(Window.partitionBy("conv_id").orderBy("place"))
    parents = turns.select("conv_id", "place").select("place", before.alias("parent"))
    return turns.join(parents, "place").select(
        F.col("conv_id").alias("tree"), F.col("place").alias("node"), "parent", F.lit(0.0).alias("score"), "role", "text")
