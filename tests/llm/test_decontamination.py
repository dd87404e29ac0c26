"""Benchmark hits against a search in plain Python."""

import random
import re

from cabflow.llm.decontamination import contamination_report, cut_spans, drop_contaminated


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items, size):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        of_item = words(item)
        n = min(size, len(of_item))
        windows = {tuple(of_item[i:i + n]) for i in range(len(of_item) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item_id))
    return len(own), len(hit), sorted(found)


def made_tables(spark):
    random.seed(3)
    some = lambda n: " ".join(random.choice(["ab", "É", "é", "Cd", "x1", "the"]) for _ in range(n))
    items = [(i, some(random.randint(1, 12))) for i in range(30)] + [(90, None), (91, "!"), (92, "the É"), (93, "the É")]
    texts = [some(random.randint(1, 60)) for _ in range(40)]
    texts += [f"{some(5)}, {items[i][1]}; {some(5)}" for i in range(30)] + [None, "", "...", "the é", "THE É!"]
    documents = [(i, t, i) for i, t in enumerate(texts)] + [(None, "the É", 0), (1, texts[1], 1)]
    return (documents, items, spark.createDataFrame(documents, "doc_id long, text string, start int").repartition(4),
            spark.createDataFrame(items, "item_id long, text string"))


def test_report_equals_search(spark):
    documents, items, docs, bench = made_tables(spark)
    got = {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in contamination_report(docs, bench, 6).collect()}
    want = set()
    for doc_id, text, _ in documents:
        n, hit, found = expected(text, items, 6)
        want.add((doc_id, n, hit, tuple(found)))
    assert got == want


def test_contaminated_documents_go_and_spans_are_cut(spark):
    rows = [(1, "before it: One two three four five, after", "k"), (2, "clean text", None), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(7, "one TWO three four five")], "item_id long, text string")
    assert {r.doc_id for r in drop_contaminated(docs, bench, 5).collect()} == {2, 3}
    cut = {r.doc_id: r.text for r in cut_spans(docs, bench, 5).collect()}
    assert cut == {1: "before it, after", 2: "clean text", 3: None}


def test_empty_tables(spark, odd_documents, no_documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert contamination_report(no_documents, nothing).count() == 0
    assert {r.n_hit for r in contamination_report(odd_documents, nothing).collect()} == {0}
    assert drop_contaminated(odd_documents, nothing).count() == odd_documents.count()
