"""Column expressions: pure, JVM-side building blocks used by the operators."""

from chargeyard.functions.addresses import (
    address_city,
    address_state,
    address_street,
    address_zip,
    normalize_address,
)
from chargeyard.functions.codes import code_in_slot, slot_of_type
from chargeyard.functions.dates import DATE_FORMATS, parse_update_date
from chargeyard.functions.hashing import hash_key, hash_key_long
from chargeyard.functions.numbers import is_decimal_text, parse_decimal
from chargeyard.functions.payers import PAYER_ALIASES, standardize_payer
from chargeyard.functions.text import match_form, safe_name, title_case

__all__ = [
    "DATE_FORMATS",
    "PAYER_ALIASES",
    "address_city",
    "address_state",
    "address_street",
    "address_zip",
    "code_in_slot",
    "hash_key",
    "hash_key_long",
    "is_decimal_text",
    "match_form",
    "normalize_address",
    "parse_decimal",
    "parse_update_date",
    "safe_name",
    "slot_of_type",
    "standardize_payer",
    "title_case",
]
