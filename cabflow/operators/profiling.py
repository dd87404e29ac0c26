"""Profiles of a table: key cardinality and quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def key_cardinality(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key column: all rows beside the exact number of distinct non-NULL values."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(k).alias("distinct_count"))
        .select(F.lit(k).alias("key_name"), "row_count", "distinct_count")
        for k in keys
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def nearest_rank_quantile(candidates: str, count: str, q: float, spread: float = 0.01, steps: int = 20) -> F.Column:
    """Pick, from ``percentile_approx`` results at ``sweep(q)``, the value whose
    rank ceil(q_k * n) is nearest to q * n (ties to the lower candidate).

    ``percentile_approx`` at q alone returns rank ceil(q * n), which in a small
    group can be further from q than a neighbouring rank.  Sweeping
    percentages q - spread .. q + spread in ``steps`` covers every integer
    rank in that window while n * spread / steps <= 1, and for larger n the
    rank at q itself is within spread / steps of q.
    """
    qs = sweep(q, spread, steps)
    n = F.col(count).cast("double")
    scored = F.array(*[
        F.struct(F.abs(F.ceil(F.lit(qk) * n) / n - F.lit(q)).alias("d"), F.lit(i).alias("i"),
                 F.col(candidates)[i].alias("v"))
        for i, qk in enumerate(qs)
    ])
    return F.array_min(scored)["v"]


def sweep(q: float, spread: float = 0.01, steps: int = 20) -> list[float]:
    """Percentages from q - spread to q + spread in ``steps`` equal steps, clipped to [0, 1]."""
    return [min(1.0, max(0.0, round(q - spread + 2 * spread * i / steps, 10))) for i in range(steps + 1)]


def null_profile_by(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Rows and NULLs of ``columns`` per value of ``by`` (NULL is its own group), in one pass."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns],
    )


def exact_quantiles(df: DataFrame, requests: dict[str, Sequence[float]],
                    target_bucket_values: int = 1_000_000,
                    work_folder: str | None = None) -> dict[str, list[float | None]]:
    """Exact linear-interpolation quantiles of numeric columns (NULLs ignored).

    ``requests`` maps a column to its probabilities.  For probability q over
    the n sorted values, position p = q * (n - 1) (0-based) gives
    ``v[floor(p)] + (p - floor(p)) * (v[ceil(p)] - v[floor(p)])``.

    No column is collected: values are counted per (column, distinct value)
    with a map-side-combined aggregate, the distinct values are range
    partitioned into buckets of about ``target_bucket_values`` whose bounds
    and sizes come to the driver (one small row per bucket), only the
    buckets holding a wanted position are ordered, each on its own, and only
    the values at the wanted positions come back.  Three
    Spark jobs in all, for any number of columns; with ``work_folder`` (a new
    folder in shared storage) the counts are written once and the input is
    scanned once.
    """
    names = list(requests)
    pairs = F.array(*[F.struct(F.lit(c).alias("m"), F.col(c).cast("double").alias("v")) for c in names])
    values = df.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("v").isNotNull())
    counted = values.groupBy("m", "v").agg(F.count(F.lit(1)).alias("n"))
    if work_folder:
        # The per-value counts are read by three jobs: write them once.
        counted.write.mode("error").parquet(work_folder)
        counted = df.sparkSession.read.parquet(work_folder)

    stats = {r["m"]: (int(r["d"]), int(r["total"])) for r in
             counted.groupBy("m").agg(F.count(F.lit(1)).alias("d"), F.sum("n").alias("total")).collect()}
    if not stats:
        return {c: [None] * len(requests[c]) for c in names}
    buckets = max(1, max(-(-d // target_bucket_values) for d, _ in stats.values()))
    bounds = (
        counted.repartitionByRange(buckets, "m", "v")
        .groupBy(F.spark_partition_id().alias("b"), "m")
        .agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("n").alias("rows"))
        .orderBy("m", "lo").collect()
    )
    start: dict[tuple, int] = {}
    by_measure: dict[str, list] = {}
    for b in bounds:
        rows = by_measure.setdefault(b["m"], [])
        first = sum(int(x["rows"]) for x in rows)
        start[(b["m"], b["lo"])] = first
        rows.append(b)

    def bucket_of(m: str, position: int):
        for b in by_measure[m]:
            s0 = start[(m, b["lo"])]
            if s0 <= position < s0 + int(b["rows"]):
                return b
        raise IndexError(position)

    wanted: dict[str, list[tuple[int, int, float]]] = {}
    needed = {}
    for m in names:
        if m not in stats:
            continue
        total = stats[m][1]
        for q in requests[m]:
            p = q * (total - 1)
            lo_pos, hi_pos = int(p // 1), int(-(-p // 1))
            wanted.setdefault(m, []).append((lo_pos, hi_pos, p - lo_pos))
            for pos in (lo_pos, hi_pos):
                b = bucket_of(m, pos)
                needed[(m, b["lo"])] = (m, b["lo"], b["hi"], start[(m, b["lo"])])

    spark = df.sparkSession
    # At most two bucket ranges per wanted quantile: a size fixed by the request.
    ranges = spark.createDataFrame(list(needed.values()), "rm string, lo double, hi double, first long")
    inside = counted.join(F.broadcast(ranges), (F.col("m") == F.col("rm")) & F.col("v").between(F.col("lo"), F.col("hi")))
    upto = F.sum("n").over(Window.partitionBy("m", "lo").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    # ``end`` counts the values up to and including this distinct value, so the
    # value at 0-based position p is the one with end - n <= p < end.
    ends = inside.select("m", "v", "n", (upto + F.col("first")).alias("end"))
    covering = F.lit(False)
    for m, positions in wanted.items():
        for lo_pos, hi_pos, _ in positions:
            for pos in {lo_pos, hi_pos}:
                covering = covering | ((F.col("m") == m) & (F.col("end") - F.col("n") <= pos) & (F.col("end") > pos))
    hits = [(r["m"], r["v"], int(r["end"]) - int(r["n"]), int(r["end"])) for r in ends.where(covering).collect()]

    def value_at(m: str, position: int) -> float:
        for hm, v, first, end in hits:
            if hm == m and first <= position < end:
                return v
        raise IndexError(position)

    out = {}
    for m in names:
        if m not in stats:
            out[m] = [None] * len(requests[m])
            continue
        res = []
        for lo_pos, hi_pos, frac in wanted[m]:
            lo = value_at(m, lo_pos)
            hi = lo if hi_pos == lo_pos else value_at(m, hi_pos)
            res.append(lo + frac * (hi - lo))
        out[m] = res
    return out
