"""Joins: star joins over dimension roles, and mirror matching."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of 64 bits in a filter of hashes.  Its size doesn't grow with the rows.
FILTER_WORDS = 1 << 18


@dataclass(frozen=True)
class Role:
    """One use of a dimension by a fact: ``fact_key`` joins ``dim_key``, and the
    dimension's ``columns`` are brought in renamed with ``prefix``."""

    fact_key: str
    dimension: DataFrame
    dim_key: str
    columns: Sequence[str]
    prefix: str = ""


def star_join(fact: DataFrame, roles: Sequence[Role]) -> DataFrame:
    """Inner equi-join of ``fact`` to each role's dimension.

    A fact row with a NULL key, or a key with no dimension row, drops out.
    Spark broadcasts dimensions below ``spark.sql.autoBroadcastJoinThreshold``,
    so lookups don't shuffle the fact.
    """
    out = fact
    for i, role in enumerate(roles):
        key = f"__dim{i}_key"
        dim = role.dimension.select(
            F.col(role.dim_key).alias(key), *[F.col(c).alias(role.prefix + c) for c in role.columns]
        )
        out = out.join(dim, F.col(role.fact_key) == F.col(key), "inner").drop(key)
    return out


def mirror_flag(
    df: DataFrame,
    match_columns: Sequence[str],
    amount: str,
    flag: str = "has_mirror",
) -> DataFrame:
    """Rows with a negative ``amount``, flagged when some row has the opposite
    amount and equal ``match_columns`` (NULLs never match).

    The positive side is reduced to distinct (key, amount) pairs before the
    join, so a key repeated many times costs one pair, not a product of
    copies, and each negative row matches at most one pair.
    """
    negatives = df.where(F.col(amount) < 0)
    mirrors = (
        df.where(F.col(amount) > 0)
        .select(*[F.col(c).alias(f"__m_{c}") for c in match_columns], (-F.col(amount)).alias("__m_amount"))
        .dropna()
        .distinct()
        .withColumn("__hit", F.lit(True))
    )
    cond: Column = F.col(amount) == F.col("__m_amount")
    for c in match_columns:
        cond = cond & (F.col(c) == F.col(f"__m_{c}"))
    joined = negatives.join(mirrors, cond, "left")
    return joined.select(*negatives.columns, F.coalesce(F.col("__hit"), F.lit(False)).alias(flag))


def paired_off(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Match rows of equal ``keys`` one to one: per distinct key the ``left_rows``, ``right_rows`` and ``pairs``.

    NULLs never match.  Rows of one key are alike, so counting them gives as
    many pairs as possible, and a key repeated very often is one row per task
    in the shuffle.
    """
    both = left.select(*keys, F.lit(1).alias("__l")).unionByName(right.select(*keys, F.lit(0).alias("__l")))
    counted = both.groupBy(*keys).agg(F.count_if(F.col("__l") == 1).alias("left_rows"),
                                      F.count_if(F.col("__l") == 0).alias("right_rows"))
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    return counted.withColumn("pairs", F.when(complete, F.least("left_rows", "right_rows")).otherwise(0))


def with_listed(rows: DataFrame, value: Column, hashes: DataFrame, output: str) -> DataFrame:
    """``rows`` with ``output``: true where ``value``, a hash, is in ``hashes`` (one column), and for few other rows.

    The hashes set bits in a filter, which is small enough to broadcast, so
    the rows stay where they are.
    """
    def place(h: Column) -> tuple[Column, Column]:
        return F.pmod(h, F.lit(FILTER_WORDS)), F.shiftrightunsigned(h, 58).cast("int")

    word, bit = place(F.col(hashes.columns[0]))
    words = (hashes.select(word.alias("__word"), bit.alias("__bit"))
             .groupBy("__word").agg(F.expr("bit_or(shiftleft(1L, __bit))").alias("__bits")))
    word, bit = place(F.col("__hash"))
    return (rows.withColumn("__hash", value).withColumns({"__word": word, "__bit": bit})
            .join(F.broadcast(words), "__word", "left")
            .withColumn(output, F.coalesce(F.getbit("__bits", "__bit") == 1, F.lit(False)))
            .drop("__hash", "__word", "__bit", "__bits"))
