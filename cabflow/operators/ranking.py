"""Row numbering within groups that stays balanced when one group is huge.

A plain ``row_number() OVER (PARTITION BY key ...)`` sorts each group in a
single task, so one key holding a third of the rows puts a third of the data
in one task.  ``row_number_within`` splits every group into sub-groups of at
most ``bucket_rows`` consecutive positions, counts the sub-groups with a
map-side-combined aggregate, turns the counts into starting offsets with a
window over the (small) per-group count table, and numbers rows inside each
sub-group.  The result equals the plain window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Positions per sub-group.  Files loaded together share their load time, so a sub-group may hold this many
# rows of each of them.
DEFAULT_BUCKET_ROWS = 1 << 14


def row_number_within(
    df: DataFrame,
    keys: Sequence[str],
    major_order: Sequence[tuple[str, bool]],
    position: str,
    tie_breakers: Sequence[str] = (),
    output: str = "row_number",
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Add ``output``: the 1-based position of each row inside its ``keys`` group.

    Rows are ordered by ``major_order`` (pairs of column name and ascending
    flag), then ``position`` ascending (a non-negative whole number, such as a
    row number in a file), then ``tie_breakers`` ascending.  NULLs group and
    sort as in a plain window (first when ascending, last when descending).
    """
    bucket = "__rank_bucket"
    offset = "__rank_offset"
    count = "__rank_count"
    sub = "__rank_group"
    major = [name for name, _ in major_order]
    sub_fields = [*keys, *major, bucket]

    # The sub-group is packed into one struct column.  A struct is never NULL,
    # so the join below infers no NULL filter and drops no row, and its NULL
    # fields still match.  The rows are shuffled once, on this column; the
    # sub-group counts are a map-side-combined aggregate of the same column
    # (a narrow second read of the input), so a hot key costs one count row
    # per sub-group in that shuffle.
    bucketed = (
        df.withColumn(bucket, F.floor(F.col(position) / F.lit(bucket_rows)).cast("long"))
        .withColumn(sub, F.struct(*[F.col(c) for c in sub_fields]))
        .drop(bucket)
    )
    sizes = bucketed.groupBy(sub).agg(F.count(F.lit(1)).alias(count))
    field = {c: F.col(f"{sub}.{c}") for c in sub_fields}
    before = Window.partitionBy(*[field[k] for k in keys]).orderBy(
        *[field[n].asc() if asc else field[n].desc() for n, asc in major_order], field[bucket].asc()
    ).rowsBetween(Window.unboundedPreceding, -1)
    # One row per sub-group, so as large as the input in the worst case: it is
    # never broadcast, and a merge join can spill.
    offsets = sizes.select(sub, F.coalesce(F.sum(count).over(before), F.lit(0)).alias(offset)).hint("merge")

    inside = Window.partitionBy(sub).orderBy(F.col(position).asc(), *[F.col(t).asc() for t in tie_breakers])
    return (
        bucketed.join(offsets, on=sub, how="inner")
        .withColumn(output, (F.col(offset) + F.row_number().over(inside)).cast("int"))
        .drop(sub, offset)
    )
