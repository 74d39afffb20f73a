"""Instrument names and price formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def context_title(name: Column) -> Column:
    """EURUSD -> Eurusd: first letter upper case, the rest lower case."""
    return F.concat(F.upper(F.substring(name, 1, 1)), F.lower(F.substring(name, 2, 1 << 20)))


def try_suffix_rename(name: Column, suffix: str = "USD", replacement: str = "TRY") -> Column:
    """Replace a trailing ``suffix`` with ``replacement``; other names are kept."""
    return F.when(name.endswith(suffix), F.regexp_replace(name, f"{suffix}$", replacement)).otherwise(name)


def six_decimals(x: Column) -> Column:
    """A price with exactly six decimals, rounded half up from its shortest decimal form."""
    return F.format_string("%.6f", x)
