"""Benchmark decontamination: find test items' word n-grams in training documents.

Built-in functions only.  The items' distinct n-grams are broadcast as a hash
table; a scan of the documents looks up the hash of each word window and
compares the words themselves on a hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.words import words_of

NGRAM = 13
# N-grams shipped to every executor, about 200 MB; a larger benchmark is joined by shuffle.
BROADCAST_NGRAMS = 1_000_000


def benchmark_ngrams(items: DataFrame, ngram: int = NGRAM) -> DataFrame:
    """(``item_id``, ``size``, ``ngram``, ``ngram_hash``): every window of ``ngram`` words of the items.

    A shorter item is one window; an item without words has none.
    """
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(ngram))
    return (words.withColumn("size", size)
            .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
            .select("item_id", "size", F.slice("words", F.col("start"), F.col("size")).alias("ngram"))
            .distinct().withColumn("ngram_hash", F.xxhash64("ngram")))


def benchmark_hits(documents: DataFrame, items: DataFrame, ngram: int = NGRAM) -> DataFrame:
    """Where windows of ``items`` (item_id, text) occur in ``documents`` (doc_id, text).

    Columns: ``doc_id``, ``text_hash``, ``n_words``, ``start`` (first word,
    from 0), ``size`` and ``item_id``.  Each document also has one row with a
    null item, so that documents without hits are reported.
    """
    grams = benchmark_ngrams(items, ngram)
    count, sizes = grams.agg(F.count(F.lit(1)), F.collect_set("size")).first()
    if count <= BROADCAST_NGRAMS:
        grams = F.broadcast(grams)
    texts = documents.select(F.col("doc_id"), F.xxhash64("text").alias("text_hash"),
                             words_of(F.col("text")).alias("words"))
    found = None
    for size in sorted({ngram, *sizes}):  # one scan of the words, all but always
        last = F.greatest(F.size("words") - size, F.lit(0))
        windows = texts.select("doc_id", "text_hash", "words", F.explode(F.sequence(F.lit(0), last)).alias("start"))
        window = F.slice("words", F.col("start") + 1, size)
        of_size = grams.where(F.col("size") == size)
        # Written as two bounds, the words are compared only where the hashes agree.
        same = (window >= F.col("ngram")) & (window <= F.col("ngram"))
        hits = (windows.join(of_size, (F.xxhash64(window) == F.col("ngram_hash")) & same, "left")
                .where("item_id is not null" + (" or start = 0" if size == ngram else ""))
                .select("doc_id", "text_hash", F.size("words").alias("n_words"), "start", F.lit(size).alias("size"),
                        "item_id"))
        found = hits if found is None else found.unionByName(hits)
    return found


def contamination_report(documents: DataFrame, items: DataFrame, ngram: int = NGRAM) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside any occurrence) and ``items`` (sorted ids found).

    One row for each distinct pair of doc_id and text (both may be null); an
    item without an id can't be reported and is left out.
    """
    document = ["doc_id", "text_hash"]
    before = (Window.partitionBy(*document).orderBy("start", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    end = F.when(F.col("item_id").isNotNull(), F.col("start") + F.col("size"))
    reached = F.greatest(F.coalesce(F.max("end").over(before), F.lit(0)), F.col("start"))
    return (benchmark_hits(documents, items.where("item_id is not null"), ngram)
            .withColumn("end", end)
            .withColumn("new", F.greatest(F.col("end") - reached, F.lit(0)))
            .groupBy(*document)
            .agg(F.max("n_words").cast("long").alias("n_words"),
                 F.coalesce(F.sum("new"), F.lit(0)).cast("long").alias("n_hit"),
                 F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))


def is_contaminated(share: int = 20) -> Column:
    """Whether at least one ``share``-th of a reported document's words are hit."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(documents: DataFrame, items: DataFrame, ngram: int = NGRAM) -> DataFrame:
    """``documents`` without the contaminated ones; all columns and other rows stay as they are."""
    bad = (contamination_report(documents, items, ngram).where(is_contaminated())
           .select(F.col("doc_id").alias("__bad_id"), F.col("text_hash").alias("__bad_hash")))
    return documents.join(bad, documents["doc_id"].eqNullSafe(bad["__bad_id"])
                          & (F.xxhash64(documents["text"]) == bad["__bad_hash"]), "left_anti")


def cut_spans(documents: DataFrame, items: DataFrame, ngram: int = NGRAM) -> DataFrame:
    """``documents`` with every hit word cut from ``text``, together with what separates it from the word before."""
    spans = (benchmark_hits(documents, items, ngram).where("item_id is not null")
             .groupBy(F.col("doc_id").alias("__cut_id"), F.col("text_hash").alias("__cut_hash"))
             .agg(F.array_distinct(F.flatten(F.collect_set(
                 F.sequence(F.col("start"), F.col("start") + F.col("size") - 1)))).alias("__cut")))
    # Each word with the separators before it, then what follows the last one.
    word, gap = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    pieces = F.regexp_extract_all("text", F.lit(f"({gap}*{word}+|{gap}+$)"), F.lit(1))
    stay = F.array_except(F.sequence(F.lit(0), F.size("__pieces") - 1), F.col("__cut"))
    text = F.when(F.col("__cut").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get("__pieces", i)), ""))
    joined = documents.join(spans, documents["doc_id"].eqNullSafe(spans["__cut_id"])
                            & (F.xxhash64(documents["text"]) == spans["__cut_hash"]), "left")
    return (joined.withColumn("__pieces", F.when(F.col("__cut").isNotNull(), pieces))
            .select(*[text.alias("text") if c == "text" else F.col(c) for c in documents.columns]))
