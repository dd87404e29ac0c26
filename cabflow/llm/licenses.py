"""Licence scans: phrases, and an exact set-similarity join of text lines with notice templates.

Built-in functions only.  A line matches a template if it contains at least
``CONTAINMENT`` of the template's distinct words.  Words are ordered by how
many documents of the corpus hold them, rarest first.  A matching line must hold
one of a template's first few words (prefix filter), have enough template words
(length filter), and from the first common word on have enough of them left on
both sides (position filter); what remains is compared exactly.

Notices are often wrapped, so every run of as many words as the template has is
compared too, across line breaks.

Some notices differ in a word or two.  Where a line or run matches several such
templates, only the one that it matches best counts.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.words import words_of

CONTAINMENT = 0.8

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening or notice sentences of well-known licences, as their texts state them.
TEMPLATES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "apache-2": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                "in compliance with the License.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "General Public License as published by the Free Software Foundation",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
            "Lesser General Public License as published by the Free Software Foundation",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "all-rights-reserved": "Copyright. All rights reserved.",
}


def _template_words(text: str) -> list[str]:
    return sorted(set(re.findall(r"[0-9a-z]+", text.lower())))


def phrase_places(words: Column, phrase: str) -> Column:
    """Where the words of ``phrase`` stand consecutively in the array ``words`` (starts, from 0)."""
    parts = phrase.split()
    all_there = F.array_contains(words, parts[-1])
    for part in parts[:-1]:
        all_there &= F.array_contains(words, part)
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - len(parts), F.lit(0)))
    return F.when(
        all_there, F.filter(starts, lambda i: F.slice(words, i + 1, len(parts)) == F.array(*map(F.lit, parts))),
    ).otherwise(F.array().cast("array<int>"))


def words_by_rarity(documents: DataFrame, templates: dict[str, str]) -> list[str]:
    """All words of ``templates``, those in the fewest ``documents`` first."""
    vocabulary = sorted({w for t in templates.values() for w in _template_words(t)})
    held = F.array_intersect(words_of(F.col("text")), F.array(*map(F.lit, vocabulary)))
    counted = documents.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    documents_with = {r["word"]: r["count"] for r in counted}
    return sorted(vocabulary, key=lambda w: (documents_with.get(w, 0), w))


def template_prefixes(templates: dict[str, str], order: list[str], containment: float) -> list[tuple]:
    """The first words of each template in ``order`` that a matching line can't all lack.

    Rows of (template, its words in order, number of them that a line must
    share, word, position of the word).
    """
    rows = []
    for label, text in templates.items():
        words = sorted(_template_words(text), key=order.index)
        needed = math.ceil(containment * len(words) - 1e-9)
        rows += [(label, words, needed, w, i) for i, w in enumerate(words[:len(words) - needed + 1])]
    return rows


def rival_templates(templates: dict[str, str], containment: float) -> dict[str, list[list[str]]]:
    """For each template, the words of those so alike that one's notice may match the other."""
    words = {label: _template_words(text) for label, text in templates.items()}

    def alike(a: list[str], b: list[str]) -> bool:
        return len(set(a) & set(b)) >= containment * min(len(a), len(b)) - 1e-9

    return {label: [w for other, w in words.items() if other != label and alike(own, w)] for label, own in words.items()}


def outdone(words: Column, common: Column) -> Column:
    """Whether one of ``rivals`` has a larger share of its words in ``words`` than the template, or as large a share of more words."""
    size = F.size("label_words")

    def better(rival: Column) -> Column:
        theirs = F.size(F.array_intersect(rival, words))
        return (theirs * size > common * F.size(rival)) | ((theirs * size == common * F.size(rival)) & (theirs > common))

    return F.exists("rivals", better)


def matching_lines(documents: DataFrame, templates: dict[str, str] = TEMPLATES,
                   containment: float = CONTAINMENT, order: list[str] | None = None) -> DataFrame:
    """Every line of ``documents`` (doc_id, text) that contains a template, and no similar one better.

    Columns: ``doc_id``, ``text_hash``, ``line_no`` (from 0), ``template``
    and ``score``, the share of the template's distinct words in the line.
    ``order`` is that of ``words_by_rarity``, if it is known.
    """
    order = order or words_by_rarity(documents, templates)
    rivals = rival_templates(templates, containment)
    rows = [(*r, rivals[r[0]]) for r in template_prefixes(templates, order, containment)]
    prefixes = documents.sparkSession.createDataFrame(
        rows, "template string, label_words array<string>, needed int, word string, position int, rivals array<array<string>>")
    first_words = F.array(*[F.lit(w) for w in sorted({r[3] for r in rows})])
    fewest = min((r[2] for r in rows), default=0)
    # A line's template words, rarest first; its other words can't match.
    held = F.array_intersect(F.array(*map(F.lit, order)), words_of(F.col("line")))
    lines = (documents.where(F.arrays_overlap(words_of(F.col("text")), first_words))
             .select("doc_id", F.xxhash64("text").alias("text_hash"),
                     F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
             .select("doc_id", "text_hash", "line_no", held.alias("held")).where(F.size("held") >= fewest))
    size = F.size("label_words")
    # Words from the shared one on, in the line and in the template.
    left = F.least(F.size("held") - F.col("at"), size - F.col("position"))
    return (lines.select("*", F.posexplode("held").alias("at", "word"))
            .join(F.broadcast(prefixes), "word")  # bounded by the templates' words
            .where((F.size("held") >= F.col("needed")) & (left >= F.col("needed")))
            .withColumn("common", F.size(F.array_intersect("held", "label_words"))).where("common >= needed")
            .where(~outdone(F.col("held"), F.col("common")))
            .select("doc_id", "text_hash", "line_no", "template", (F.col("common") / size).alias("score")).distinct())


def matching_windows(documents: DataFrame, templates: dict[str, str] = TEMPLATES,
                     containment: float = CONTAINMENT, order: list[str] | None = None) -> DataFrame:
    """Templates contained in a run of as many words of a document as they have, wherever its lines break.

    Columns: ``doc_id``, ``text_hash``, ``template`` and ``score``, the
    largest share of the template's distinct words in one run; repeats occur.
    """
    order = order or words_by_rarity(documents, templates)
    prefixes, rivals = template_prefixes(templates, order, containment), rival_templates(templates, containment)
    rows = [(label, words, needed, rivals[label], [r[3] for r in prefixes if r[0] == label],
             len(re.findall(r"[0-9a-z]+", templates[label].lower())))
            for label, words, needed, _, position in prefixes if position == 0]
    notices = documents.sparkSession.createDataFrame(
        rows, "template string, label_words array<string>, needed int, rivals array<array<string>>, "
              "first_words array<string>, width int")
    first_words = F.array(*[F.lit(w) for w in sorted({r[3] for r in prefixes})])
    texts = (documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
             .where(F.arrays_overlap("words", first_words))
             .withColumn("held", F.array_intersect(F.array(*map(F.lit, order)), "words")))
    likely = texts.join(F.broadcast(notices), F.size(F.array_intersect("held", "label_words")) >= F.col("needed"))
    # A matching run holds one of the first words, so it lies within a width of one.
    width = F.col("width")
    places = F.filter(F.sequence(F.lit(1), F.size("words")),
                      lambda i: F.array_contains(F.col("first_words"), F.get("words", i - 1)))
    around = F.transform(places, lambda i: F.slice(
        "words", F.greatest(i - width + 1, F.lit(1)), i + width - F.greatest(i - width + 1, F.lit(1))))

    def common_words(i: Column) -> Column:
        run = F.slice("near", i, width)
        common = F.size(F.array_intersect(F.col("label_words"), run))
        return F.when(common < F.col("needed"), 0).when(outdone(run, common), 0).otherwise(common)

    common = F.array_max(F.transform(F.sequence(F.lit(1), F.size("near")), common_words))
    return (likely.select("doc_id", "text_hash", "template", "label_words", "needed", "width", "rivals",
                          F.explode(around).alias("near"))
            .withColumn("common", common).where("common >= needed")
            .select("doc_id", "text_hash", "template", (F.col("common") / F.size("label_words")).alias("score")))


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """Licence evidence for every row of ``documents`` (doc_id, text; null text: empty).

    Columns: ``doc_id``, ``n_words``, ``places`` (the phrases' first words,
    from 0, ascending), ``phrase_labels``, ``labels`` (with the templates'
    too; both distinct and sorted) and ``score``: 1 with a phrase, else the
    best template's containment, else 0.
    """
    order = words_by_rarity(documents, templates)
    lines = (matching_lines(documents, templates, containment, order).drop("line_no")
             .unionByName(matching_windows(documents, templates, containment, order))
             .groupBy(F.col("doc_id").alias("line_doc"), F.col("text_hash").alias("line_hash"))
             .agg(F.collect_set("template").alias("line_labels"), F.max("score").alias("line_score")))
    found = F.array(*[F.struct(F.lit(label).alias("label"), phrase_places(F.col("words"), phrase).alias("at"))
                      for phrase, label in phrases.items()])
    texts = (documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
             .select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), found.alias("found"))
             .select("doc_id", "text_hash", "n_words",
                     F.array_sort(F.flatten(F.transform("found", lambda x: x["at"]))).alias("places"),
                     F.array_sort(F.array_distinct(F.transform(F.filter("found", lambda x: F.size(x["at"]) > 0),
                                                               lambda x: x["label"]))).alias("phrase_labels")))
    joined = texts.join(lines, F.col("doc_id").eqNullSafe(F.col("line_doc"))
                        & (F.col("text_hash") == F.col("line_hash")), "left")
    more = F.coalesce("line_labels", F.array().cast("array<string>"))
    return joined.select("doc_id", "n_words", "places", "phrase_labels",
                         F.array_sort(F.array_union("phrase_labels", more)).alias("labels"),
                         F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce("line_score", F.lit(0.0)))
                         .alias("score"))
