"""Column expressions shared by the operators."""

from pricevault.functions.keys import business_key, normalize_symbol
from pricevault.functions.capture import capture_time, file_key, store_of, shard_of
from pricevault.functions.prices import (
    STRICT_JSON,
    parse_object,
    is_valid_price,
)

__all__ = [
    "business_key",
    "normalize_symbol",
    "capture_time",
    "file_key",
    "store_of",
    "shard_of",
    "STRICT_JSON",
    "parse_object",
    "is_valid_price",
]
