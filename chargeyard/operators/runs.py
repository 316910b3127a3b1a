"""A ledger of warehouse runs: what each run loaded and added, and whether it has run before."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeyard.operators.warehouse import TableStore, load_star

LEDGER = "load_runs"
ADDED = {
    "new_hospitals": "dim_hospital", "new_procedures": "dim_procedure_code", "new_settings": "dim_setting", "new_plans": "dim_plan",
    "new_charges": "fact_charge",
}
LEDGER_SCHEMA = f"period date, n_files long, n_rows long, digest string, {', '.join(f'{name} long' for name in ADDED)}"


def load_star_run(charges: DataFrame, store: TableStore, period: date, n_files: int) -> None:
    """Load one period's cleaned charges into the star warehouse at ``store`` and note in its ledger what that added.

    A run with the same period and rows as an earlier one is left out. Added rows are counted against all that the ledger
    knows of, so rows that an interrupted run left behind count for the run that completes it.
    """
    ledger = store.read(LEDGER)
    known = [] if ledger is None else ledger.collect()
    content = F.sum(F.xxhash64(*charges.columns).cast("decimal(38,0)")).cast("string")
    size = charges.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(content, F.lit("")).alias("digest")).first()
    if any((row.period, row.n_files, row.n_rows, row.digest) == (period, n_files, size.rows, size.digest) for row in known):
        return
    loaded = load_star(charges, store)
    added = [loaded[table].count() - sum(row[name] for row in known) for name, table in ADDED.items()]
    store.append(LEDGER, store.spark.createDataFrame([(period, n_files, size.rows, size.digest, *added)], LEDGER_SCHEMA).coalesce(1))
