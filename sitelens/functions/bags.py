"""Look up entries of the key/value bags carried by each event.

A bag is an array of (key, value) structs whose value struct has one field
per type. Lookups keep the array (a map would reject repeated keys) and read
the first matching entry. For keys whose meaning depends on being single, a
guarded lookup fails the job when an event carries the key twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def entries(bag: Column, key: str) -> Column:
    """Entries of `bag` whose key equals `key` exactly."""
    return F.filter(bag, lambda e: e["key"] == F.lit(key))


def lookup(bag: Column, key: str, field: str) -> Column:
    """`field` of the first entry keyed `key`; NULL when absent."""
    return F.get(entries(bag, key), 0)["value"][field]


def single_lookup(bag: Column, key: str, field: str) -> Column:
    """As `lookup`, but raise an error when the key occurs more than once."""
    found = entries(bag, key)
    return F.when(
        F.size(found) > 1,
        F.raise_error(F.lit(f"event carries parameter '{key}' more than once")),
    ).otherwise(F.get(found, 0)["value"][field])


def has_key(bag: Column, key: str) -> Column:
    """True when the bag holds the key at least once (false for a NULL bag)."""
    return F.coalesce(F.exists(bag, lambda e: e["key"] == F.lit(key)), F.lit(False))


def key_count(bag: Column, key: str) -> Column:
    """Number of entries keyed `key` (0 for a NULL bag)."""
    return F.coalesce(F.size(entries(bag, key)), F.lit(0))
