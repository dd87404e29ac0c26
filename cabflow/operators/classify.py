"""Ordered rule classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_true_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """The label of the first rule whose predicate is true, else NULL.

    A predicate that evaluates to NULL (a NULL operand) counts as false, so a
    missing value never triggers a rule.
    """
    if not rules:
        return F.lit(None).cast("string")
    label, pred = rules[0]
    out = F.when(pred, F.lit(label))
    for label, pred in rules[1:]:
        out = out.when(pred, F.lit(label))
    return out
