"""Price summaries kept current: an update reads only the facts that changed.

Facts lie in buckets by hospital. For every bucket and group the store keeps partial results: hospitals, and number, mean
and squared deviation of each price. A bucket that changed gets new partial results from its facts alone. A summary adds up
the partial results of all buckets, so nothing is ever subtracted and it equals one made from all facts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeyard.operators.warehouse import TableStore, snowflake_facts
from chargeyard.sinks.buckets import BucketedTable


@dataclass(frozen=True)
class KeptSummary:
    """A summary by one dimension: its id, the name of the hospital count, means by fact column, and deviations likewise."""

    id_col: str
    hospitals: str
    means: dict[str, str]
    deviations: dict[str, str]


KEPT = {
    "procedure_summary": KeptSummary(
        "procedure_id", "num_hospitals_offering", {"gross_charge": "avg_gross_charge", "negotiated_dollar": "avg_negotiated_rate"},
        {"negotiated_dollar": "stddev_negotiated"},
    ),
    "payer_summary": KeptSummary("plan_id", "num_hospitals", {"negotiated_dollar": "avg_negotiated_dollar", "negotiated_pct": "avg_negotiated_pct"}, {}),
    "setting_summary": KeptSummary(
        "setting_id", "num_hospitals", {"gross_charge": "avg_gross_charge", "discounted_cash": "avg_cash_price", "negotiated_dollar": "avg_negotiated_rate"}, {},
    ),
}


def _partial(facts: DataFrame, summary: KeptSummary) -> DataFrame:
    spread = [F.struct(F.count(c).alias("n"), F.avg(c).alias("mean"), (F.var_pop(c) * F.count(c)).alias("squares")).alias(c) for c in summary.means]
    return facts.groupBy("place", summary.id_col).agg(F.count_distinct("hospital_id").alias("hospitals"), *spread)


def _joined(measure: str) -> Column:
    """Number, mean and squared deviation of a measure over all buckets. There is one entry per bucket."""

    def add(a: Column, b: Column) -> Column:
        n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
        both = F.struct(n.alias("n"), (a["mean"] + apart * b["n"] / n).alias("mean"), (a["squares"] + b["squares"] + apart * apart * a["n"] * b["n"] / n).alias("squares"))
        return F.when(b["n"] == 0, a).when(a["n"] == 0, b).otherwise(both)

    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))
    parts = F.transform(F.array_sort(F.collect_list(F.struct("place", measure))), lambda part: part[measure])
    return F.aggregate(parts, nothing, add)


def _summary(partials: DataFrame, summary: KeptSummary) -> DataFrame:
    joined = partials.groupBy(summary.id_col).agg(F.sum("hospitals").alias(summary.hospitals), *[_joined(c).alias(c) for c in summary.means])
    means = [F.when(F.col(c)["n"] > 0, F.col(c)["mean"]).alias(name) for c, name in summary.means.items()]
    deviations = [F.when(F.col(c)["n"] > 1, F.sqrt(F.col(c)["squares"] / (F.col(c)["n"] - 1))).alias(name) for c, name in summary.deviations.items()]
    return joined.select(summary.id_col, summary.hospitals, *means, *deviations)


def update_summaries(store: TableStore) -> dict[str, DataFrame]:
    """Bring the stored procedure, payer and setting summaries of a snowflake warehouse up to date.

    Each is stored by its dimension's id as a new version, so readers always find a whole one. What has changed is told by
    comparing the facts' folders with those seen last time; a run that was interrupted is made up for by the next.
    """
    facts, found = snowflake_facts(store), {}
    for name, summary in KEPT.items():
        partials = BucketedTable(store.spark, store.path(f"{name}_parts"), buckets=facts.buckets, place="place")
        loads = facts.loads()
        changed = {int(bucket) for bucket in loads if partials.note.get(bucket) != loads[bucket]}
        stored = store.latest_version(name)
        if changed or stored is None:
            rows = facts.read(changed).withColumn("place", facts.bucket())
            partials.write(_partial(rows, summary), changed, loads)
            path = store.next_version(name)
            _summary(partials.read(), summary).write.parquet(path)
            stored = store.spark.read.parquet(path)
        found[name] = stored
    return found
