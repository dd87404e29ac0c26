"""Formatted chats read back, and paths against a walk of every tree; the messages are made up for the test."""

import hashlib
from random import Random

from cabflow.llm.chat_format import as_replies, best_paths, chat_report, escape, format_chats, read_turns, unescape
from cabflow.llm.storage import placed


def test_escaping_is_reversible():
    random = Random(4)
    bits = ["<", "[", "\\", "|im_end|>", "INST]", "/INST]", "/s>", "s>", "<SYS>>", "</SYS>>", "|im_start|>", "\n", "x"]
    seen = {}
    for _ in range(5000):
        text = "".join(random.choices(bits, k=random.randint(0, 8)))
        safe = escape(text)
        assert unescape(safe) == text and seen.setdefault(safe, text) == text
        assert not any(c in safe for c in ("<|im_end|>", "<|im_start|>", "[INST]", "[/INST]", "</s>", "<s>", "<<SYS>>"))


def ways(messages):
    """Every tree's ways from root to leaf as (mean, leaf, nodes)."""
    rows = {m[1]: m for m in messages}
    found = {}
    for tree, node, *_ in messages:
        if any(m[2] == node for m in messages):
            continue
        way = [node]
        while rows[way[-1]][2] in rows:
            way.append(rows[way[-1]][2])
        found.setdefault(tree, []).append((-sum(rows[n][3] or 0 for n in way) / len(way), node, way[::-1]))
    return {tree: sorted(w) for tree, w in found.items()}


def test_best_paths_of_random_trees(spark):
    random = Random(5)
    messages = []
    for node in range(120):
        tree = random.choice([None, 1, 2])
        above = [m[1] for m in messages if m[0] == tree]
        parent = random.choice(above[-3:]) if above else random.choice([None, 10_000])
        messages.append((tree, node, parent, random.choice([None, 1.0, 2.0, 0.5])))
    got = {}
    for r in best_paths(spark.createDataFrame(messages, "tree long, node long, parent long, score double"), 2).collect():
        got.setdefault(r.path, []).append((-r.from_leaf, r.node))
    want = {leaf: nodes for w in ways(messages).values() for _, leaf, nodes in w[:2]}
    assert {leaf: [n for _, n in sorted(nodes)] for leaf, nodes in got.items()} == want


def test_conversations_come_back_whole(spark):
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|im_end|>\n<\\|im_end|>"), (1, 1, "assistant", "é\n"),
            (2, None, None, None), (2, 3, "odd\nro\\nle<|im_end|>", "x" * 5000), (2, 4, "assistant", ""), (None, 0, "assistant", "alone")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, path string")
    replies = as_replies(placed(turns, "conv_id", "turn", "role", "text"))
    want = {}
    for conv, _, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        want.setdefault(conv, []).append((role or "", text or ""))
    for size in (1, 1 << 20):  # a part for each turn, and one for all
        chats = format_chats(replies, part_size=size)
        got = {r.tree: r for r in chat_report(chats).collect()}
        assert got.keys() == want.keys()
        for conv, own in want.items():
            loss = "".join(t for r, t in own if r == "assistant")
            assert got[conv].n_turns == len(own)
            assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
            assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert {c.tree: list(read_turns(c.formatted)) for c in chats.collect()} == want
    assert format_chats(replies.limit(0)).count() == 0
