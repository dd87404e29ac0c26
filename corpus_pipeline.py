"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), works on all documents its
predecessor kept, and returns a DataFrame; ``folder`` holds the side tables
(``labels``, ``benchmark``).  Stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import decontamination, jobs, line_dedup, packing, quality, simhash
from cabflow.llm.encoding import read_vocabulary
from cabflow.llm.storage import written


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.drop_poor(docs, jobs.quality_model(spark, folder, docs))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that nearly repeat an earlier line of any document."""
    shorter = line_dedup.drop_repeated_lines(docs)
    return shorter.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_near(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each SimHash group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, jobs.table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack what is left; one row per piece, with its tokens and place."""
    return packing.pack(packing.token_pieces(docs, read_vocabulary(), jobs.PACK_END))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near),
    ("benchmark decontamination", drop_benchmark_copies),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written and read again."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
