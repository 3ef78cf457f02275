"""Search query validation and normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_term(query: Column) -> Column:
    """Return whether a query contains a non-whitespace character."""
    return query.rlike(r"[^ \t\r\n]")


def normalize_query(query: Column) -> Column:
    """Lowercase a query, collapse whitespace to single spaces and trim it."""
    return F.trim(F.regexp_replace(F.lower(query), r"[ \t\r\n]+", " "))
