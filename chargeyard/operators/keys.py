"""Surrogate keys, survivors and key matching.

Dense numbering avoids the single-task global window: rows are range-sorted
across the cluster, materialised once with ``checkpoint`` (range bounds are
sampled, so the layout is pinned before it is numbered), counted per
partition, and each row gets its partition's offset plus its position in
the partition.  Only the per-partition counts — one row per partition — are
brought together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeyard.runtime import checkpoint_root

OrderSpec = Sequence["str | Column"]


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition equating ``keys`` of two frames with NULL equal to NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def assign_dense_ids(
    df: DataFrame,
    order_by: OrderSpec,
    id_col: str,
    start: int = 0,
) -> DataFrame:
    """Number rows ``start + 1``, ``start + 2``, ... in ``order_by`` order (ascending, NULLs first).

    The ids depend only on the data and the order, not on how the input is
    partitioned.  Rows equal in ``order_by`` get distinct ids in arbitrary order.
    """
    checkpoint_root(df.sparkSession)
    cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    pinned = df.orderBy(*cols).checkpoint(eager=True)
    tagged = pinned.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return numbered.select(
        (F.lit(start).cast("long") + F.col("_off") + position + 1).alias(id_col),
        *[c for c in df.columns],
    )


def assign_sparse_ids(df: DataFrame, id_col: str, start: int = 0) -> DataFrame:
    """Give each row a unique id above ``start``; ids are not consecutive.

    The ids are fixed by materialising the result once, so reading it twice
    gives the same ids.
    """
    checkpoint_root(df.sparkSession)
    with_id = df.select((F.monotonically_increasing_id() + F.lit(start + 1)).alias(id_col), "*")
    return with_id.checkpoint(eager=True)


def stored_max(df: DataFrame | None, id_col: str) -> int:
    """Largest stored id, 0 for a missing or empty table (one scalar to the driver)."""
    if df is None:
        return 0
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | tuple],
    seldom_repeated: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """One row per key (NULL keys equal): the first by ``order_by``.

    ``order_by`` items are a column name (ascending, NULLs last) or a tuple
    ``(column, "asc"|"desc", "first"|"last")``.  Columns not named break
    remaining ties in column order.  Implemented as a grouped ``min`` over a
    struct, so map-side partial aggregation keeps one candidate per key and
    task before the shuffle: a key holding a large share of all rows does not
    land in one task as a whole.  Where keys are ``seldom_repeated`` that finds
    little to drop, but sorts each task's whole input and spills.  Rows are
    then shuffled into ranges of keys first, which is also half as much to
    shuffle and serves a later ordering by the keys, NULLs first, too.
    ``within`` names columns that follow from the keys and by which rows were
    shuffled already; no other shuffle is needed then.
    """
    if seldom_repeated and not within:
        df = df.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys])
    keys = [*within, *keys]
    fields = []
    for i, spec in enumerate(order_by):
        if isinstance(spec, str):
            c, direction, nulls = spec, "asc", "last"
        else:
            c, direction, nulls = (list(spec) + ["asc", "last"])[:3]
        col = F.col(c)
        null_flag = col.isNull() if nulls == "last" else col.isNotNull()
        fields.append(null_flag.alias(f"_n{i}"))
        if direction == "asc":
            fields.append(col.alias(f"_v{i}"))
        else:
            fields.append(_descending(col, df.schema[c].dataType).alias(f"_v{i}"))
    rest = [c for c in df.columns if c not in keys]
    fields.append(F.struct(*[F.col(c) for c in rest]).alias("_row"))
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col("_best._row")[c].alias(c) for c in rest]).select(*df.columns)


def _descending(col: Column, dtype) -> Column:
    from pyspark.sql import types as T

    if isinstance(dtype, T.NumericType):
        return -col.cast("double")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return -F.unix_micros(col.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return -F.unix_date(col)
    raise TypeError(f"descending order on {dtype} is not supported by keep_first")


def new_rows(incoming: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose ``keys`` (NULL equal to NULL) match no existing row."""
    renamed = existing.select(*[F.col(k).alias(f"_e_{k}") for k in keys])
    cond = None
    for k in keys:
        c = incoming[k].eqNullSafe(renamed[f"_e_{k}"])
        cond = c if cond is None else cond & c
    return incoming.join(renamed, cond, "left_anti")


def resolve_keys(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence,
    id_col: str,
    how: str = "left",
) -> DataFrame:
    """Add ``id_col`` from ``dim`` matched null-safely on the natural key.

    ``on`` lists key columns present in both, or ``(df column or
    expression, dim column)`` pairs.  ``how='inner'`` drops
    rows that find no member; ``'left'`` keeps them with a NULL id.
    """
    pairs = [(k, k) if isinstance(k, str) else tuple(k) for k in on]
    d = dim.select(F.col(id_col).alias(f"_d_{id_col}"), *[F.col(dc).alias(f"_d_{i}") for i, (_, dc) in enumerate(pairs)])
    cond = None
    for i, (lc, _) in enumerate(pairs):
        left = F.col(lc) if isinstance(lc, str) else lc
        c = left.eqNullSafe(d[f"_d_{i}"])
        cond = c if cond is None else cond & c
    joined = df.join(d, cond, how)
    return joined.select(F.col(f"_d_{id_col}").alias(id_col), *[df[c] for c in df.columns])
