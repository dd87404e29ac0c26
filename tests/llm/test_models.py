"""Quality and language models: held-out accuracy and odd input; licence scans."""

import re
import textwrap
from fractions import Fraction

from pyspark.sql import functions as F

from cabflow.llm import jobs
from cabflow.llm.language import fit_language, has_letter, predict_language
from cabflow.llm.licenses import TEMPLATES, matching_lines, matching_windows, scan_licenses
from cabflow.llm.quality import drop_poor, fit_quality, score_quality


def test_quality_on_held_out_documents(spark, medium_dir):
    labels = jobs.table(spark, medium_dir, "labels").select("doc_id", "quality")
    held = jobs.score_documents(spark, medium_dir).where("held_out").join(labels, "doc_id").where("quality is not null").collect()
    assert sum(r.predicted == r.quality for r in held) >= 0.9 * len(held)


def test_language_on_held_out_documents(spark, medium_dir):
    documents = jobs.table(spark, medium_dir, "documents").select("doc_id", "lang")
    held = jobs.identify_languages(spark, medium_dir).where("held_out").join(documents, "doc_id").where("lang is not null").collect()
    assert sum(r.lang_pred == r.lang for r in held) >= 0.95 * len(held)


def test_numbers_are_no_letters():
    assert not has_letter("\u00bd \u00b2 \u2460 7!") and has_letter("\u00bd \u00e9")


def test_odd_texts(spark, odd_documents, no_documents):
    labelled = odd_documents.select("doc_id", "text", (F.col("doc_id") % 2).alias("label"), F.lit("xx").alias("lang"))
    for rows in (labelled, labelled.where("false")):
        quality, language = fit_quality(rows), fit_language(rows)
        scored = score_quality(odd_documents, quality).collect()
        assert len(scored) == odd_documents.count() and all(0 <= r.score <= 1 for r in scored)
        assert score_quality(no_documents, quality).count() == predict_language(no_documents, language).count() == 0
        assert drop_poor(odd_documents, quality, 0.0).count() == odd_documents.count()
        for r in predict_language(odd_documents, language).where("doc_id in (0, 1, 2, 3)").collect():
            assert (r.lang_pred, r.score, r.sure) == ("und", 0.0, False)


def test_licence_phrases(spark):
    texts = ["Released under the MIT\nLicense. CC BY-NC, cc by nc cc by nc", "mit license", None, "Apache License, Version 2.0"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.places, r.phrase_labels) for r in scan_licenses(rows).collect()}
    assert got == {0: ([1, 5, 8, 11], ["cc-by-nc", "mit"]), 1: ([], []), 2: ([], []), 3: ([0], ["apache-2"])}


def test_each_notice_gets_its_own_label(spark):
    wrapped = {x: "Some code.\n" + textwrap.indent(textwrap.fill(t, 50), "# ") + "\nimport this" for x, t in TEMPLATES.items()}
    both = TEMPLATES["cc-by-sa"] + " Pictures: " + TEMPLATES["cc-by"]
    texts = [(x, t) for source in (TEMPLATES, wrapped) for x, t in source.items()] + [("cc-by,cc-by-sa", both)]
    rows = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (",".join(r.labels), r.score) for r in scan_licenses(rows).collect()}
    assert got == {i: (x, 1.0) for i, (x, _) in enumerate(texts)}
    assert scan_licenses(rows.limit(0)).count() == 0


def best_templates(words):
    """Templates of which ``words`` hold enough, without those that a similar template outdoes."""
    sets = {label: set(re.findall("[0-9a-z]+", t.lower())) for label, t in TEMPLATES.items()}
    rank = {label: (Fraction(len(words & t), len(t)), len(words & t)) for label, t in sets.items()}
    return {a for a, t in sets.items() if rank[a][0] >= Fraction(4, 5) and not any(
        rank[b] > rank[a] for b, u in sets.items() if 5 * len(t & u) >= 4 * min(len(t), len(u)))}


def test_notices_equal_search(spark, odd_documents):
    lines = []
    for text in TEMPLATES.values():
        parts = text.split()
        lines += [text, " ".join(parts[2:]), " ".join(parts[::2]), f"Note: {text.upper()} and more"]
    rows = [(i, "\n".join(lines[i:i + 3])) for i in range(0, len(lines), 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    tokens = lambda t: re.findall("[0-9a-z]+", t.lower())
    got = {(r.doc_id, r.line_no, r.template) for r in matching_lines(documents).collect()}
    want = {(i, n, label) for i, text in rows for n, line in enumerate(text.split("\n")) for label in best_templates(set(tokens(line)))}
    assert got == want and len(want) > len(TEMPLATES)
    runs = {(i, label) for i, text in rows for label, t in TEMPLATES.items() for at in range(len(tokens(text)))
            if label in best_templates(set(tokens(text)[at:at + len(tokens(t))]))}
    assert {(r.doc_id, r.template) for r in matching_windows(documents).collect()} == runs
    assert scan_licenses(odd_documents).count() == odd_documents.count()
