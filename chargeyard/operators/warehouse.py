"""Incremental warehouse loads.

Every load takes cleaned charge rows and a :class:`TableStore` holding the
stored state (tables are absent on the first load) and returns the new
state.  Loads are insert-only where the model says so: new rows are found
with a null-safe anti join and appended, stored files are never rewritten,
and ids continue from the stored maximum, so reloading a batch adds nothing
and stored ids never change.  Merges that replace rows write a new table
version instead of overwriting the one being read.  Dimensions are written
before facts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeyard.functions import hash_key_long
from chargeyard.operators.keys import (
    assign_dense_ids,
    keep_first,
    new_rows,
    resolve_keys,
    stored_max,
)
from chargeyard.runtime import checkpoint_root, is_complete, list_versions, table_exists
from chargeyard.schemas import PRICE_COLUMNS
from chargeyard.sinks.buckets import PLACE, BucketedTable


class TableStore:
    """Parquet tables under one folder: ``root/<name>``.

    A missing table reads as ``None`` (first load); a table whose write did
    not finish raises, so an error is never mistaken for a first load.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame | None:
        path = self.path(name)
        if not table_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path)

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def create(self, name: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(self.path(name))

    def next_version(self, name: str) -> str:
        """Path of a new version folder of ``name``; earlier versions stay readable."""
        versions = list_versions(self.spark, self.path(name))
        return f"{self.path(name)}/v={versions[-1] + 1 if versions else 0}"

    def latest_version(self, name: str) -> DataFrame | None:
        """The newest completed version of a versioned table, or ``None``."""
        for n in reversed(list_versions(self.spark, self.path(name))):
            if is_complete(self.spark, f"{self.path(name)}/v={n}"):
                return self.spark.read.parquet(f"{self.path(name)}/v={n}")
        return None


def upsert_dimension(
    store: TableStore,
    name: str,
    incoming: DataFrame,
    keys: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Insert-only dimension load.

    ``incoming`` holds one row per natural key (plus attributes).  Keys not
    stored yet, compared null-safely, get ids from the stored maximum + 1 in
    ascending key order (NULLs first) and are appended; stored rows never
    change.  Returns the whole dimension.
    """
    existing = store.read(name)
    fresh = incoming if existing is None else new_rows(incoming, existing, keys)
    numbered = assign_dense_ids(fresh, list(keys), id_col, stored_max(existing, id_col))
    store.append(name, numbered)
    return store.read(name)


def facts_not_stored(incoming: DataFrame, existing: DataFrame | None, identity: Sequence[str], ranged: int = 0) -> DataFrame:
    """Distinct identities of ``incoming`` that ``existing`` lacks; NULL equals NULL.

    One grouping removes repeats and finds what is stored already. By default tasks send each identity once. For rows that
    seldom repeat, ``ranged`` tells how many leading identity columns divide them into ranges: one shuffle then serves both
    the grouping and a later ordering by the identity.
    """
    flagged = incoming.select(*identity, F.lit(False).alias("_stored"))
    if existing is not None:
        flagged = flagged.unionByName(existing.select(*identity, F.lit(True).alias("_stored")))
    if ranged:
        flagged = flagged.repartitionByRange(*[F.col(c).asc_nulls_first() for c in identity[:ranged]])
    return flagged.groupBy(*identity).agg(F.bool_or("_stored").alias("_stored")).where("not _stored").drop("_stored")


def append_facts(
    store: TableStore,
    name: str,
    incoming: DataFrame,
    identity: Sequence[str],
    id_col: str,
    ranged: int = 0,
) -> DataFrame:
    """Append distinct facts whose whole identity (NULL equal to NULL) is not stored yet.

    New facts are numbered from the stored maximum + 1 in ascending order of
    the identity columns, NULLs first.  A changed price is a new identity, so
    it adds a fact and keeps the old one.  ``ranged`` is explained in :func:`facts_not_stored`.
    """
    existing = store.read(name)
    fresh = facts_not_stored(incoming, existing, identity, ranged)
    numbered = assign_dense_ids(fresh, list(identity), id_col, stored_max(existing, id_col))
    store.append(name, numbered)
    return store.read(name)


def merge_insert(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows unchanged plus source rows whose key (NULL-safe) is not in the target."""
    if target is None:
        return source
    return target.unionByName(new_rows(source, target, keys))


def merge_upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    id_col: str,
    last_id: int | None = None,
) -> DataFrame:
    """Replace matched rows with the source's values, keeping their stored ids; insert the rest.

    ``source`` has one row per key and no id.  Unmatched source keys get ids
    from ``last_id`` (the target's maximum) + 1 in ascending key order, NULLs first.
    """
    if target is None:
        return assign_dense_ids(source, list(keys), id_col, 0)
    values = [c for c in source.columns if c not in keys]
    changes = source.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.struct(*values).alias("_new"))
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys])
    value = {c: F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c) for c in values}
    kept = target.join(changes, same_key, "left").select(id_col, *[value.get(c, F.col(c)) for c in source.columns])
    last_id = stored_max(target, id_col) if last_id is None else last_id
    inserted = assign_dense_ids(new_rows(source, target, keys), list(keys), id_col, last_id)
    return kept.unionByName(inserted)


def first_hospital_details(rows: DataFrame) -> DataFrame:
    """One row per hospital name with location and date from its first row (location, then date; NULLs last)."""
    h = rows.select("hospital_name", "hospital_location", "last_updated_on").distinct()  # a few rows, instead of sorting all charges
    return keep_first(h, ["hospital_name"], ["hospital_location", "last_updated_on"])


def _read_loaded(store: TableStore, names: Sequence[str]) -> dict[str, DataFrame]:
    found = {name: store.read(name) for name in names}
    missing = [name for name, table in found.items() if table is None]
    if missing:
        raise ValueError(f"no loaded warehouse at {store.root}: {', '.join(missing)} missing")
    return found


# ---------------------------------------------------------------- star model

STAR_TABLES = ("dim_hospital", "dim_procedure_code", "dim_setting", "dim_plan", "fact_charge")
STAR_IDENTITY = ["hospital_id", "code_id", "setting_id", "plan_id", *PRICE_COLUMNS]


def load_star(charges: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    """Load cleaned charges into the production star: four dimensions and an append-only fact."""
    dim_hospital = upsert_dimension(
        store, "dim_hospital", first_hospital_details(charges), ["hospital_name"], "hospital_id"
    )
    with_h = resolve_keys(charges, dim_hospital, ["hospital_name"], "hospital_id", "left")
    procedures = with_h.select("hospital_id", "cpt_code", "description").distinct()
    dim_procedure = upsert_dimension(
        store, "dim_procedure_code", procedures, ["hospital_id", "cpt_code", "description"], "code_id"
    )
    settings = charges.select(F.lower("setting").alias("setting")).distinct()
    dim_setting = upsert_dimension(store, "dim_setting", settings, ["setting"], "setting_id")
    plans = charges.select("payer_name", "plan_name").distinct()
    dim_plan = upsert_dimension(store, "dim_plan", plans, ["payer_name", "plan_name"], "plan_id")

    dimensions = {"dim_hospital": dim_hospital, "dim_procedure_code": dim_procedure, "dim_setting": dim_setting, "dim_plan": dim_plan}
    fact = append_facts(store, "fact_charge", with_star_ids(charges, dimensions), STAR_IDENTITY, "charge_id", ranged=4)
    return dimensions | {"fact_charge": fact}


def with_star_ids(charges: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Cleaned charges with the ids of their hospital, procedure, setting and plan.

    Procedures are the only large dimension and come last: rows then carry ids instead of names when they are shuffled for them.
    """
    rows = resolve_keys(charges, star["dim_hospital"], ["hospital_name"], "hospital_id", "left")
    rows = resolve_keys(rows, star["dim_setting"], [(F.lower(F.col("setting")), "setting")], "setting_id")
    rows = resolve_keys(rows, star["dim_plan"], ["payer_name", "plan_name"], "plan_id")
    return resolve_keys(rows, star["dim_procedure_code"], ["hospital_id", "cpt_code", "description"], "code_id")


def read_star(store: TableStore) -> dict[str, DataFrame]:
    """The tables of a star warehouse that is already loaded."""
    return _read_loaded(store, STAR_TABLES)


def star_facts_with_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Star facts with their natural keys: hospital, code, description, setting, payer and plan."""
    f = star["fact_charge"]
    h = star["dim_hospital"].select("hospital_id", "hospital_name", "hospital_location", "last_updated_on")
    p = star["dim_procedure_code"].select("code_id", "hospital_id", "cpt_code", "description")
    s = star["dim_setting"].select("setting_id", "setting")
    pl = star["dim_plan"].select("plan_id", "payer_name", "plan_name")
    # The large dimension first, so that facts are shuffled for it without the other names.
    return f.join(p, ["code_id", "hospital_id"]).join(h, "hospital_id").join(s, "setting_id").join(pl, "plan_id")


# ------------------------------------------------------------ two-fact model

CHARGE_VALUES = [
    "standard_charge_gross",
    "standard_charge_discounted_cash",
    "standard_charge_methodology",
    "standard_charge_min",
    "standard_charge_max",
]
RATE_VALUES = [
    "standard_charge_negotiated_dollar",
    "standard_charge_negotiated_percentage",
    "standard_charge_negotiated_algorithm",
    "estimated_amount",
]


def has_rate(rows: DataFrame) -> DataFrame:
    """Rows that carry a payer rate: payer is not the 'Unknown' placeholder, or a plan is named."""
    return rows.filter(~F.col("payer_name").eqNullSafe("Unknown") | F.col("plan_name").isNotNull())


def load_two_fact(charges: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    """List prices and negotiated rates in separate facts, each rate tied to its own charge."""
    dim_hospital = upsert_dimension(
        store, "dim_hospital", charges.select("hospital_name").distinct(), ["hospital_name"], "hospital_id"
    )
    dim_setting = upsert_dimension(
        store, "dim_setting", charges.select("setting").distinct(), ["setting"], "setting_id"
    )
    dim_procedure = upsert_dimension(
        store,
        "dim_procedure",
        charges.select("cpt_code", "description").distinct(),
        ["cpt_code", "description"],
        "procedure_id",
    )
    dim_payer = upsert_dimension(
        store, "dim_payer", charges.select("payer_name").distinct(), ["payer_name"], "payer_id"
    )
    with_payer = resolve_keys(charges, dim_payer, ["payer_name"], "payer_id")
    dim_plan = upsert_dimension(
        store, "dim_plan", with_payer.select("plan_name", "payer_id").distinct(), ["plan_name", "payer_id"], "plan_id"
    )

    keyed = resolve_keys(with_payer, dim_hospital, ["hospital_name"], "hospital_id")
    keyed = resolve_keys(keyed, dim_setting, ["setting"], "setting_id")
    keyed = resolve_keys(keyed, dim_plan, ["plan_name", "payer_id"], "plan_id")
    keyed = resolve_keys(keyed, dim_procedure, ["cpt_code", "description"], "procedure_id")
    charge_identity = ["hospital_id", "setting_id", "procedure_id", *CHARGE_VALUES]
    fact_charge = append_facts(store, "fact_charge", keyed, charge_identity, "charge_id", ranged=3)

    rated = resolve_keys(has_rate(keyed), fact_charge, charge_identity, "charge_id", "inner")
    rate_identity = ["charge_id", "plan_id", *RATE_VALUES]
    fact_rate = append_facts(store, "fact_negotiated_charge", rated, rate_identity, "negotiated_id", ranged=2)
    return {
        "dim_hospital": dim_hospital,
        "dim_setting": dim_setting,
        "dim_procedure": dim_procedure,
        "dim_payer": dim_payer,
        "dim_plan": dim_plan,
        "fact_charge": fact_charge,
        "fact_negotiated_charge": fact_rate,
    }


TWO_FACT_TABLES = ("dim_hospital", "dim_setting", "dim_procedure", "dim_payer", "dim_plan", "fact_charge", "fact_negotiated_charge")


def read_two_fact(store: TableStore) -> dict[str, DataFrame]:
    """The tables of a two-fact warehouse that is already loaded."""
    return _read_loaded(store, TWO_FACT_TABLES)


def _two_fact_charges(tf: dict[str, DataFrame]) -> DataFrame:
    c = tf["fact_charge"]
    h = tf["dim_hospital"].select("hospital_id", "hospital_name")
    s = tf["dim_setting"].select("setting_id", "setting")
    p = tf["dim_procedure"].select("procedure_id", "cpt_code", "description")
    return c.join(h, "hospital_id").join(s, "setting_id").join(p, "procedure_id")


def _two_fact_rates(tf: dict[str, DataFrame]) -> DataFrame:
    r = tf["fact_negotiated_charge"]
    pl = tf["dim_plan"].select("plan_id", "plan_name", "payer_id")
    py = tf["dim_payer"].select("payer_id", "payer_name")
    return r.join(pl, "plan_id", "left").join(py, "payer_id", "left")


DENORMALIZED = [
    "hospital_name",
    "setting",
    "cpt_code",
    "description",
    *CHARGE_VALUES,
    "payer_name",
    "plan_name",
    *RATE_VALUES,
]


def denormalize_charges(tf: dict[str, DataFrame]) -> DataFrame:
    """Every charge with each of its own rates; a charge without rates gives one row of NULL rates."""
    charges = _two_fact_charges(tf)
    rates = _two_fact_rates(tf).drop("plan_id", "payer_id", "negotiated_id")
    return charges.join(rates, "charge_id", "left").select(*DENORMALIZED)


def denormalize_negotiated(tf: dict[str, DataFrame]) -> DataFrame:
    """One row per negotiated rate with its own charge's list prices and dimensions."""
    charges = _two_fact_charges(tf)
    rates = _two_fact_rates(tf).drop("plan_id", "payer_id", "negotiated_id")
    return rates.join(charges, "charge_id", "inner").select(*DENORMALIZED)


# ----------------------------------------------------------- snowflake model

SNOWFLAKE_MEASURES = [
    ("standard_charge_gross", "gross_charge"),
    ("standard_charge_discounted_cash", "discounted_cash"),
    ("standard_charge_min", "min_charge"),
    ("standard_charge_max", "max_charge"),
    ("standard_charge_negotiated_dollar", "negotiated_dollar"),
    ("standard_charge_negotiated_percentage", "negotiated_pct"),
    ("standard_charge_negotiated_algorithm", "negotiated_algorithm"),
    ("estimated_amount", "estimated_amount"),
]
SNOWFLAKE_KEY = ["hospital_id", "procedure_id", "plan_id", "setting_id"]


SNOWFLAKE_TABLES = ("dim_hospital", "dim_procedure", "dim_payer", "dim_plan", "dim_setting", "dim_methodology")


def snowflake_facts(store: TableStore) -> BucketedTable:
    """The snowflake's facts, stored in buckets by hospital."""
    return BucketedTable(store.spark, store.path("fact"), ["hospital_id"], "fact_id")


def merge_facts(facts: BucketedTable, rows: DataFrame, keys: Sequence[str], update: bool) -> None:
    """Merge ``rows``, one for each key, into stored facts.

    New keys are inserted with the next ids. With ``update`` stored facts take over the values of their key's row, NULLs
    included, and keep their id. Only the buckets of ``rows`` are read, and only those are written.
    """
    id_col = facts.id_col
    if not facts.exists:
        facts.write(assign_dense_ids(rows, list(keys), id_col, 0))
        return
    checkpoint_root(rows.sparkSession)
    pinned = rows.checkpoint()
    touched = facts.touched(pinned)
    stored = facts.read(touched)
    if update:
        facts.write(merge_upsert(stored, pinned, keys, id_col, facts.last_id), touched)
    else:
        facts.write(assign_dense_ids(new_rows(pinned, stored, keys), list(keys), id_col, facts.last_id))


def read_snowflake(store: TableStore) -> dict[str, DataFrame]:
    """The tables of a snowflake warehouse that is already loaded."""
    facts = snowflake_facts(store)
    if not facts.exists:
        raise ValueError(f"no loaded warehouse at {store.root}: fact missing")
    return _read_loaded(store, SNOWFLAKE_TABLES) | {"fact": facts.read()}


def load_snowflake(charges: DataFrame, store: TableStore, update: bool = False) -> dict[str, DataFrame]:
    """Six dimensions and one fact per (hospital, procedure, plan, setting), merged by business key.

    Among the rows of a business key the survivor is the first by
    methodology id, then the measures in column order (NULLs last).  With
    ``update`` a stored fact is replaced by the new survivor (keeping its
    id); otherwise stored facts stay and only new keys are inserted.
    """
    dim_hospital = upsert_dimension(
        store, "dim_hospital", first_hospital_details(charges), ["hospital_name"], "hospital_id"
    )
    dim_procedure = upsert_dimension(
        store,
        "dim_procedure",
        charges.select("cpt_code", "description").distinct(),
        ["cpt_code", "description"],
        "procedure_id",
    )
    dim_payer = upsert_dimension(
        store, "dim_payer", charges.select("payer_name").distinct(), ["payer_name"], "payer_id"
    )
    with_payer = resolve_keys(charges, dim_payer, ["payer_name"], "payer_id")
    dim_plan = upsert_dimension(
        store, "dim_plan", with_payer.select("plan_name", "payer_id").distinct(), ["plan_name", "payer_id"], "plan_id"
    )
    dim_setting = upsert_dimension(
        store, "dim_setting", charges.select("setting").distinct(), ["setting"], "setting_id"
    )
    dim_methodology = upsert_dimension(
        store,
        "dim_methodology",
        charges.select(F.col("standard_charge_methodology").alias("methodology")).distinct(),
        ["methodology"],
        "methodology_id",
    )
    keyed = resolve_keys(with_payer, dim_hospital, ["hospital_name"], "hospital_id")
    keyed = resolve_keys(keyed, dim_plan, ["plan_name", "payer_id"], "plan_id")
    keyed = resolve_keys(keyed, dim_setting, ["setting"], "setting_id")
    keyed = resolve_keys(
        keyed, dim_methodology, [("standard_charge_methodology", "methodology")], "methodology_id"
    )
    keyed = resolve_keys(keyed, dim_procedure, ["cpt_code", "description"], "procedure_id")
    facts = keyed.select(
        *SNOWFLAKE_KEY, "methodology_id", *[F.col(src).alias(dst) for src, dst in SNOWFLAKE_MEASURES]
    )
    survivors = keep_first(facts, SNOWFLAKE_KEY, ["methodology_id", *[dst for _, dst in SNOWFLAKE_MEASURES]], seldom_repeated=True)
    facts = snowflake_facts(store)
    merge_facts(facts, survivors, SNOWFLAKE_KEY, update)
    fact_cols = ["fact_id", *SNOWFLAKE_KEY, "methodology_id", *[dst for _, dst in SNOWFLAKE_MEASURES]]
    return {
        "dim_hospital": dim_hospital,
        "dim_procedure": dim_procedure,
        "dim_payer": dim_payer,
        "dim_plan": dim_plan,
        "dim_setting": dim_setting,
        "dim_methodology": dim_methodology,
        "fact": facts.read().select(*fact_cols),
    }


# --------------------------------------------------------- hash-keyed model

HASH_VALUES = [
    "standard_charge_gross",
    "standard_charge_discounted_cash",
    "standard_charge_negotiated_dollar",
    "standard_charge_negotiated_percentage",
    "standard_charge_negotiated_algorithm",
    "estimated_amount",
]


def with_content_ids(charges: DataFrame) -> DataFrame:
    """Add ids derived from content: the same row gets the same ids in any loader."""
    h = charges.withColumn("hospital_id", hash_key_long(F.col("hospital_name"), F.col("hospital_location")))
    h = h.withColumn("payer_id", hash_key_long(F.col("payer_name")))
    h = h.withColumn("plan_id", hash_key_long(F.col("plan_name"), F.col("payer_id").cast("string")))
    return h.withColumn(
        "charge_id", hash_key_long(F.col("hospital_id").cast("string"), F.col("cpt_code"), F.col("setting"))
    )


def _insert_new(store: TableStore, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    stored = store.read(name)
    fresh = rows if stored is None else new_rows(rows, stored, keys)
    store.append(name, fresh)
    return store.read(name)


def load_hash_keyed(charges: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    """Six tables keyed by content hashes; only keys not yet stored are inserted."""
    rows = with_content_ids(charges)
    hospital = rows.select("hospital_id", "hospital_name", "hospital_location").distinct()
    procedure = rows.select("cpt_code").distinct()
    payer = rows.select("payer_id", "payer_name").distinct()
    plan = rows.select("plan_id", "plan_name", "payer_id").distinct()
    charge = rows.select("charge_id", "hospital_id", "cpt_code", "setting").distinct()
    negotiated = keep_first(
        rows.select("charge_id", "plan_id", *HASH_VALUES), ["charge_id", "plan_id"], HASH_VALUES, seldom_repeated=True
    )
    out = {
        "hospital": _insert_new(store, "hospital", hospital, ["hospital_id", "hospital_name", "hospital_location"]),
        "procedure_code": _insert_new(store, "procedure_code", procedure, ["cpt_code"]),
        "payer": _insert_new(store, "payer", payer, ["payer_id", "payer_name"]),
        "plan": _insert_new(store, "plan", plan, ["plan_id", "plan_name", "payer_id"]),
        "charge": _insert_new(store, "charge", charge, ["charge_id", "hospital_id", "cpt_code", "setting"]),
    }
    out["negotiated_charge"] = _insert_new(store, "negotiated_charge", negotiated, ["charge_id", "plan_id"])
    return out


def hash_keyed_rows(hk: dict[str, DataFrame]) -> DataFrame:
    """Negotiated charges with their ids, natural keys and values."""
    n = hk["negotiated_charge"]
    c = hk["charge"]
    h = hk["hospital"].select("hospital_id", "hospital_name").dropDuplicates(["hospital_id"])
    p = hk["plan"].select("plan_id", "plan_name", "payer_id").dropDuplicates(["plan_id"])
    py = hk["payer"].select("payer_id", "payer_name").dropDuplicates(["payer_id"])
    out = n.join(c, "charge_id").join(h, "hospital_id").join(p, "plan_id").join(py, "payer_id")
    return out.select(
        "charge_id", "plan_id", "hospital_id", "payer_id", "hospital_name", "cpt_code", "setting",
        "payer_name", "plan_name", *HASH_VALUES,
    )


# ------------------------------------------------------------- latest model

LATEST_KEY = ["hospital_name", "cpt_code", "payer_name", "plan_name"]
LATEST_COLUMNS = [
    *LATEST_KEY,
    "received_at",
    "last_updated_on",
    "hospital_location",
    "description",
    "setting",
    "standard_charge_gross",
    "standard_charge_negotiated_dollar",
    "standard_charge_negotiated_percentage",
    "estimated_amount",
    "standard_charge_methodology",
]


def latest_per_key(rows: DataFrame, *extra: str, within: Sequence[str] = ()) -> DataFrame:
    """One row per key: latest update date (NULL oldest), then latest arrival, then first by the rest.

    ``extra`` columns are kept too. They only decide between rows that are equal otherwise, NULL first.
    ``within`` is explained in :func:`keep_first`.
    """
    r = rows.select(*LATEST_COLUMNS, *extra, *within).withColumn("_updated", F.try_to_date(F.col("last_updated_on"), "yyyy-MM-dd"))
    order = [
        ("_updated", "desc", "last"),
        ("received_at", "desc", "last"),
        *[c for c in LATEST_COLUMNS if c not in LATEST_KEY and c not in ("received_at", "last_updated_on")],
    ]
    return keep_first(r, LATEST_KEY, order, seldom_repeated=True, within=within).drop("_updated", *within)


def load_latest(charges_with_arrival: DataFrame, store: TableStore) -> DataFrame:
    """Merge a batch into the latest-charge table: matched keys are updated, new keys inserted.

    The merge is order-free (latest date, then latest arrival wins), so
    replaying files in any order gives the same table.  Charges are stored in
    buckets by hospital, and only those of the batch's hospitals are rewritten.
    """
    table = BucketedTable(store.spark, store.path("latest_charge"), ["hospital_name"])
    batch = charges_with_arrival.select(*LATEST_COLUMNS)
    touched = table.touched(batch) if table.exists else set()
    combined = table.read(touched).unionByName(batch) if touched else batch
    table.write(latest_per_key(table.gather(combined, ["cpt_code"]), within=PLACE), touched, gathered=True)
    return table.read()


HOSPITAL_COLUMNS = [
    "hospital_name", "hospital_location", "hospital_street", "hospital_city", "hospital_state", "hospital_zip",
    "last_updated_on", "received_at",
]


def latest_hospitals(rows: DataFrame) -> DataFrame:
    """One row per hospital: the latest update date (NULL oldest), then latest arrival, then first by address."""
    dated = rows.select(*HOSPITAL_COLUMNS).distinct().withColumn("_updated", F.try_to_date(F.col("last_updated_on"), "yyyy-MM-dd"))
    order = [("_updated", "desc", "last"), ("received_at", "desc", "last"), *HOSPITAL_COLUMNS[1:6]]
    return keep_first(dated, ["hospital_name"], order).drop("_updated")


def load_latest_hospitals(charges_with_arrival: DataFrame, store: TableStore) -> DataFrame:
    """Merge a batch into the table of latest hospital details, beside the latest charges; any order gives the same table."""
    stored = store.latest_version("latest_hospital")
    batch = latest_hospitals(charges_with_arrival)
    path = store.next_version("latest_hospital")
    latest_hospitals(batch if stored is None else stored.unionByName(batch)).write.mode("errorifexists").parquet(path)
    return store.spark.read.parquet(path)


def build_dimension(
    df: DataFrame,
    cols: Sequence[str],
    id_col: str,
    parent: tuple[DataFrame, Sequence[str], str] | None = None,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Rebuild a dimension from the distinct values of ``cols``, ids 1, 2, ... (NULLs first).

    ``parent`` is ``(parent dimension, join columns, parent id column)``:
    each member then carries its parent's id, found null-safely.
    ``order_by`` sets the numbering order (default ``cols``).
    """
    members = df.select(*cols).distinct()
    if parent is not None:
        parent_dim, on, parent_id = parent
        members = resolve_keys(members, parent_dim, list(on), parent_id, "inner")
    return assign_dense_ids(members, list(order_by or cols), id_col, 0)


def build_payer_plan(charges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rebuild payer and plan dimensions from distinct values.

    Payers are numbered 1, 2, ... by name; plans are the distinct
    (payer, plan) pairs, each with its payer's id, numbered by
    (payer_id, plan_name); NULLs first.
    """
    payers = build_dimension(charges, ["payer_name"], "payer_id")
    plans = build_dimension(
        charges, ["payer_name", "plan_name"], "plan_id", (payers, ["payer_name"], "payer_id"),
        order_by=["payer_id", "plan_name"],
    )
    return payers, plans.select("plan_id", "plan_name", "payer_id", "payer_name")
