"""Text normalisation for search phrases and site-search terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for query normalisation: ASCII space, tab, newline, vertical
# tab, form feed, carriage return, and the ideographic space U+3000.
_WS_CLASS = "[ \\t\\n\\x0B\\f\\r\\u3000]"


def normalize_query(q: Column) -> Column:
    """Trim white space (ASCII and U+3000), collapse inner runs to one ASCII
    space and lower-case letters."""
    trimmed = F.regexp_replace(q, f"^{_WS_CLASS}+|{_WS_CLASS}+$", "")
    return F.lower(F.regexp_replace(trimmed, f"{_WS_CLASS}+", " "))
