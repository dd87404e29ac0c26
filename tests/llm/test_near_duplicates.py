"""SimHash groups, line deduplication and components against brute force."""

import random

import xxhash
from pyspark.sql import functions as F

from cabflow.llm.components import connected_components
from cabflow.llm.line_dedup import SHINGLE, band_keys, drop_repeated_lines, reaches
from cabflow.llm.simhash import drop_near_duplicates, near_duplicates, near_fingerprints, simhash


def groups_of(nodes, links):
    """Smallest member of each node's group."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components(spark):
    random.seed(1)
    links = [(random.randrange(300), random.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)]
    links += [(5, 5), (500, 7), (500, 7)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert got == groups_of(linked, [x for x in links if x[0] != x[1]])


def test_simhash_of_a_text():
    shingles = ["the cat sat", "cat sat the", "sat the cat", "the cat sat"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash("The cat\tsat  the\x0bcat sat") % 2**64 == want
    assert simhash("A b") % 2**64 == xxhash.xxh64_intdigest("a b", 42)
    assert simhash(None) == simhash(" \n") == 0


def test_near_fingerprints_equal_all_pairs(spark):
    random.seed(2)
    prints = [random.getrandbits(64) for _ in range(60)] + [0, 2**64 - 1, 1, 2**63]
    for p in prints[:40]:
        for n in (1, 2, 3, 4):
            prints.append(p ^ sum({1 << random.randrange(64) for _ in range(n)}))
    signed = sorted({p - (p >> 63 << 64) for p in prints})
    got = {tuple(r) for r in near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3}


def test_looks_are_not_broadcast(spark, tmp_path, capsys):
    spark.range(2000).selectExpr("xxhash64(id) as fingerprint").write.parquet(f"{tmp_path}/prints")
    near_fingerprints(spark.read.parquet(f"{tmp_path}/prints")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_documents(spark, odd_documents, no_documents):
    got = near_duplicates(odd_documents).collect()
    assert len(got) == odd_documents.count()
    blank = {r.component_id for r in got if r.fingerprint == 0}
    assert blank == {0}  # texts without words link like any others
    kept = drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect() if not (r.text or "").strip()} == {0}
    assert near_duplicates(no_documents).count() == 0


def made_lines():
    """Long lines, some with small edits, so that every similar pair is far above the limit or far below it."""
    random.seed(4)
    line = lambda: " ".join("".join(random.choices("abcdefgh", k=random.randint(3, 9))) for _ in range(30))
    base = [line() for _ in range(40)]
    edited = [b[:50] + "#" + b[51:] for b in base[:20]]
    return base, edited


def test_repeated_lines_go(spark):
    base, edited = made_lines()
    rows = [(i, "\n".join(["Yes.", b, ""]), "kept") for i, b in enumerate(base)]
    rows += [(100 + i, f"{e}\nYes.\nown line number {i} of this text only {i * 7919}", None) for i, e in enumerate(edited)]
    rows += [(200, base[0], None), (201, None, None), (202, "", None), (None, base[1], None), (200, base[0], None)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, line string").repartition(4))
    assert got.count() == len(rows)
    texts = {r.doc_id: r.text for r in got.collect()}
    assert all(reaches(b, e, 0.9) for b, e in zip(base, edited))
    assert all(texts[i] == rows[i][1] for i in range(40) if i != 1)
    assert texts[1] == "Yes.\n" and texts[None] == base[1]  # a null doc_id sorts first
    assert all(texts[100 + i] == rows[40 + i][1].split("\n", 1)[1] for i in range(20))
    assert texts[200] == texts[202] == "" and texts[201] is None


def test_similar_lines_far_apart_in_a_large_band(spark):
    random.seed(5)
    word = lambda: "".join(random.choices("abcdefghijklmnop", k=random.randint(2, 7)))
    notice = [word() for _ in range(45)]
    lines = []
    for _ in range(500):
        copy = list(notice)
        for i in random.sample(range(45), 2):
            copy[i] = word()
        lines.append(" ".join(copy))
    shingles = [{x[i:i + SHINGLE] for i in range(len(x) - SHINGLE + 1)} for x in lines]
    bands = [set(k) for k in band_keys(lines).tolist()]
    similar = [(a, b) for b in range(500) for a in range(b)
               if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])]
    count = lambda links: len(set(groups_of(range(500), links).values()))
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    left = drop_repeated_lines(rows).where("text != ''").count()
    assert count(similar) <= left <= count([(a, b) for a, b in similar if bands[a] & bands[b]])


def test_lines_of_odd_documents(odd_documents, no_documents):
    assert drop_repeated_lines(odd_documents).count() == odd_documents.count()
    assert drop_repeated_lines(no_documents).count() == 0
    assert drop_repeated_lines(odd_documents).agg(F.sum("removed_lines")).first()[0] == 0
