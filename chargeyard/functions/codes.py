"""Picking the procedure code out of a publisher's code slots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def slot_of_type(code_type: str, slots: Sequence[int], type_col: str = "code_{}_type") -> Column:
    """Number of the lowest slot whose type equals ``code_type`` exactly, else NULL."""
    return F.coalesce(
        *[F.when(F.col(type_col.format(i)) == code_type, F.lit(i)) for i in slots],
        F.lit(None).cast("int"),
    )


def code_in_slot(
    code_type: str,
    slots: Sequence[int],
    code_col: str = "code_{}",
    type_col: str = "code_{}_type",
) -> Column:
    """Code of the lowest slot whose type equals ``code_type`` exactly (may be NULL)."""
    expr = None
    for i in slots:
        cond = F.col(type_col.format(i)) == code_type
        expr = F.when(cond, F.col(code_col.format(i))) if expr is None else expr.when(cond, F.col(code_col.format(i)))
    return expr
