"""Readers for the landing zone: row tables, published CSV files and JSON documents."""

from chargeyard.sources.csv_files import (
    read_csv_positional,
    read_csv_skip_lines,
    read_csv_typed,
    read_preamble_csv,
    read_preamble_records,
)
from chargeyard.sources.tables import ChargeTables, read_charge_json, read_table

__all__ = [
    "ChargeTables",
    "read_charge_json",
    "read_csv_positional",
    "read_csv_skip_lines",
    "read_csv_typed",
    "read_preamble_csv",
    "read_preamble_records",
    "read_table",
]
