"""chargeyard: Spark jobs for hospital standard-charge files.

The package reads published price files in their tall, typed, wide, labelled
and nested-JSON layouts, conforms them to one canonical charge table, cleans
and standardises it, loads dimensional warehouses incrementally with stable
keys, profiles data quality and summarises prices.  Every operator is a
DataFrame function, so one job handles any number of hospitals.
"""

__version__ = "0.1.0"
