"""Price history: every negotiated price with the period in which it held.

The store keeps each file's rates, in buckets by hospital. A load adds its files there and derives the history of the touched
buckets anew from all of their files, so files may arrive late or in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeyard.operators.analytics import ITEM_KEY
from chargeyard.operators.warehouse import TableStore
from chargeyard.sinks.buckets import PLACE, BucketedTable

FILE = ["hospital_name", "file_path", "last_updated_on", "received_at"]


def listed_rates(rows_with_arrival: DataFrame) -> DataFrame:
    """The negotiated dollar of every charge with its file and item."""
    updated = F.try_to_date(F.col("last_updated_on"), "yyyy-MM-dd")
    return rows_with_arrival.withColumn("last_updated_on", updated).select(*FILE, *ITEM_KEY, F.col("standard_charge_negotiated_dollar").alias("rate"))


def file_rates(listed: DataFrame) -> DataFrame:
    """The lowest rate of each file for each item that it lists; NULL if it lists the item without one. Rows are gathered in buckets."""
    return listed.groupBy(*PLACE, *FILE, *ITEM_KEY).agg(F.min("rate").alias("rate")).drop(*PLACE)


def price_history(rates: DataFrame, table: BucketedTable) -> DataFrame:
    """One row per hospital, item and longest run of the hospital's consecutive files that list the item at one rate.

    Files follow each other by update date, then arrival (NULLs first), then path. A price holds from its first file's date
    to that of the first file after its run. Only one row per file and item reaches the windows. Rows are gathered in the buckets of
    ``table``.
    """
    in_turn = Window.partitionBy("hospital_name").orderBy(F.asc_nulls_first("last_updated_on"), F.asc_nulls_first("received_at"), "file_path")
    files = rates.select(*FILE).distinct().select(
        F.col("hospital_name").alias("_hospital"),
        F.col("file_path").alias("_file"),
        F.row_number().over(in_turn).alias("place"),
        F.lead("last_updated_on").over(in_turn).alias("until"),
        F.lead("file_path").over(in_turn).isNull().alias("latest"),
    )
    item = [*PLACE, "hospital_name", *ITEM_KEY]
    so_far = Window.partitionBy(*item).orderBy("place")
    continues = (F.lag("place").over(so_far) == F.col("place") - 1) & F.lag("rate").over(so_far).eqNullSafe(F.col("rate"))
    placed = table.gather(rates, ["cpt_code"]).join(F.broadcast(files), F.col("hospital_name").eqNullSafe(F.col("_hospital")) & (F.col("file_path") == F.col("_file")))
    runs = placed.withColumn("starts", (~F.coalesce(continues, F.lit(False))).cast("int")).withColumn("run", F.sum("starts").over(so_far))
    return runs.groupBy(*item, "run").agg(
        F.min_by("file_path", "place").alias("first_file"),
        F.min_by("last_updated_on", "place").alias("valid_from"),
        F.max_by("until", "place").alias("valid_to"),
        F.bool_or("latest").alias("is_current"),
        F.max("rate").alias("rate"),
        F.count(F.lit(1)).alias("n_files"),
    ).drop("run", *PLACE)


def load_price_history(charges_with_arrival: DataFrame, store: TableStore) -> DataFrame:
    """Add a batch of whole files to the history at ``store``; a file that is loaded again replaces its former rates.

    Only the buckets of the batch's hospitals are read and written. A load that broke off is made up for by repeating it.
    """
    rates = BucketedTable(store.spark, store.path("file_rate"), ["hospital_name"])
    history = BucketedTable(store.spark, store.path("price_history"), ["hospital_name"])
    listed = listed_rates(charges_with_arrival)
    touched = rates.touched(listed)
    if rates.exists:
        loaded = listed.select(F.col("file_path").alias("_loaded")).distinct()
        listed = rates.read(touched).join(F.broadcast(loaded), F.col("file_path").eqNullSafe(F.col("_loaded")), "left_anti").unionByName(listed)
    rates.write(file_rates(rates.gather(listed, ["cpt_code"])), touched, gathered=True)
    history.write(price_history(rates.read(touched), history), touched, gathered=True)
    return history.read()
