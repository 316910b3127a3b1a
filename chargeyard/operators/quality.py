"""Profiling and data-quality reports, returned as tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: NULL values, values empty after trimming, and the row count (one pass)."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        if dict(df.dtypes)[c] == "string":
            aggs.append(F.count_if(F.trim(F.col(c)) == "").alias(f"e{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"e{i}"))
    wide = df.agg(*aggs)
    stacked = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"), F.col(f"e{i}").alias("empty_count")) for i, c in enumerate(cols)]
    )
    return wide.select(F.inline(stacked), F.col("_rows").alias("n_rows"))


def row_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total against distinct records (optionally per group)."""
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return distinct.groupBy(*by).agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    ).withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct"))


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: count, mean, sample stddev, min and max as numbers (one pass)."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"c{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).cast("double").alias(f"lo{i}"),
            F.max(x).cast("double").alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    stacked = F.array(
        *[
            F.struct(
                F.lit(c).alias("measure"),
                F.col(f"c{i}").alias("count"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(stacked))


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    The one-row side is joined on a constant key and broadcast; its size is
    one row whatever the data size.
    """
    one = totals.withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one), "_one").drop("_one")


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` (NULL once) with the number of distinct values on every row."""
    values = df.select(col).distinct()
    n = values.agg(F.count(F.lit(1)).alias("n_distinct"))
    return attach_totals(values, n)


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col`` (NULL its own value) and each value's share of all rows."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.sum("n_rows").alias("_total"))
    return attach_totals(counts, total).select(
        col, "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")
    )


def missing_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Rows lacking any of ``key_cols`` (for example facts without a plan id)."""
    cond = None
    for c in key_cols:
        e = F.col(c).isNull()
        cond = e if cond is None else cond | e
    return df.filter(cond)


def preview(df: DataFrame, n: int, order_by: Sequence) -> DataFrame:
    """The first ``n`` rows in a stated order, so the preview repeats (a distributed top-n)."""
    return df.orderBy(*order_by).limit(n)


def price_contradictions(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Per file, the rows whose prices contradict each other; a comparison needs both numbers."""
    value = {m.removeprefix("standard_charge_"): F.col(m) for m in measures}
    flags = {
        "n_cash_above_gross": value["discounted_cash"] > value["gross"],
        "n_below_min": value["negotiated_dollar"] < value["min"],
        "n_above_max": value["negotiated_dollar"] > value["max"],
        "n_min_above_max": value["min"] > value["max"],
        "n_negative": F.least(*value.values()) < 0,
    }
    flags = {name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()}
    return rows.groupBy("file_path").agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(flag).alias(name) for name, flag in flags.items()],
        F.count_if(F.greatest(*flags.values())).alias("n_contradictory"),
    )
