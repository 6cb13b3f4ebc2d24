"""Business keys and symbol normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space: spaces, tabs, line breaks, form feeds.
_EDGE_BLANKS = r"^\s+|\s+$"


def business_key(symbol: Column) -> Column:
    """Data Vault hash key of a coin id.

    Lower-case hex SHA-256 of the UTF-8 bytes of the id upper-cased with full,
    locale-independent Unicode case mapping (so ``straße`` hashes as ``STRASSE``).
    Ids that differ only in case share a key; blanks are not removed.
    """
    return F.sha2(F.upper(symbol), 256)


def normalize_symbol(symbol: Column) -> Column:
    """Trim surrounding white space and lower-case with Unicode rules."""
    return F.lower(F.regexp_replace(symbol, _EDGE_BLANKS, ""))
