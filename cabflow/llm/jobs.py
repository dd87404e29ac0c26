"""The operators applied to a folder of tables; every job takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import (
    alignment,
    decontamination,
    language,
    licenses,
    line_dedup,
    packing,
    quality,
    simhash,
    token_files,
    top_k,
    warc,
)
from cabflow.llm.encoding import read_vocabulary

# Ids that end a document in token files and in packed sequences.
FILE_END, PACK_END = 2, 0


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def encode_to_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents and read them back: place, length and CRC-32 of each document's ids."""
    vocabulary = read_vocabulary()
    shards = token_files.write_token_files(table(spark, folder, "documents"), vocabulary, FILE_END)
    read = token_files.read_token_files(shards, vocabulary)
    return read.select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("token_ids").alias("ids_crc32"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies inside 13-word passages of benchmark items."""
    report = decontamination.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return report.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                         decontamination.is_contaminated().alias("contaminated"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and read every record back."""
    index = warc.write_bundles(table(spark, folder, "pages"))
    return warc.read_bundles(index).drop("payload")


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that nearly repeat an earlier one, with the number of lines removed."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), read_vocabulary(), PACK_END)
    return packing.pack(pieces).select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                                       F.col("checksum").alias("ids_crc32"), "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best other vectors for every hundredth one, by inner product of components in 1024ths."""
    vectors = table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = vectors.where(finite).select("vec_id", F.transform("x", lambda x: F.floor(x * 1024)).alias("vector"))
    return top_k.top_k(whole, whole.where("vec_id % 100 = 0"), 10)


def quality_model(spark: SparkSession, folder: str, documents: DataFrame | None = None) -> quality.QualityModel:
    """Fitted on labelled documents outside the held-out fold."""
    labels = table(spark, folder, "labels").where(fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    texts = (table(spark, folder, "documents") if documents is None else documents).select("doc_id", "text")
    return quality.fit_quality(texts.join(labels, "doc_id"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; one document in five is held out from fitting."""
    scored = quality.score_quality(table(spark, folder, "documents"), quality_model(spark, folder))
    return scored.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licenses.scan_licenses(table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; one document in four is held out from fitting."""
    documents = table(spark, folder, "documents")
    model = language.fit_language(documents.where(fold(4) != 2))
    return language.predict_language(documents, model).select(
        "doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "sure")


def group_near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    near = simhash.near_duplicates(table(spark, folder, "documents"))
    return near.select("doc_id", simhash.as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    documents = table(spark, folder, "documents")
    return alignment.alignment_report(alignment.align_tokens(documents, read_vocabulary(), alignment.read_pieces()))
