"""Split page URLs into host and path with plain string functions.

Rules: the host is the text after a leading lower-case 'http://' or
'https://' up to the next '/' (or the end). Without that prefix, or with an
empty host, the host is NULL and the path is the whole URL. The path keeps
its query string and fragment; a bare host gives the empty path ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _after_scheme(url: Column) -> Column:
    return (
        F.when(url.startswith("https://"), F.substring(url, 9, 1 << 30))
        .when(url.startswith("http://"), F.substring(url, 8, 1 << 30))
    )


def url_host(url: Column) -> Column:
    """Host of an http(s) URL, NULL when there is none."""
    return F.nullif(F.substring_index(_after_scheme(url), "/", 1), F.lit(""))


def url_path(url: Column) -> Column:
    """URL without scheme and host; a URL without a host stays whole."""
    rest = _after_scheme(url)
    host = F.nullif(F.substring_index(rest, "/", 1), F.lit(""))
    return F.when(host.isNull(), url).otherwise(
        F.substring(rest, F.length(host) + 1, 1 << 30)
    )


def with_url_parts(
    df: DataFrame,
    url_column: str,
    host: str | None = "host_name",
    path: str | None = "page_path",
) -> DataFrame:
    """Add the host and path of a URL column.

    The text after the scheme is projected once as a column, so the host and
    path expressions reference it instead of repeating the parsing (and any
    bag lookup behind the URL) in every expression that needs it.
    """
    rest, bare_host = "__url_rest", "__url_host"
    url = F.col(url_column)
    out = df.withColumn(rest, _after_scheme(url))
    out = out.withColumn(bare_host, F.nullif(F.substring_index(F.col(rest), "/", 1), F.lit("")))
    cols = {}
    if host:
        cols[host] = F.col(bare_host)
    if path:
        cols[path] = F.when(F.col(bare_host).isNull(), url).otherwise(
            F.substring(F.col(rest), F.length(F.col(bare_host)) + 1, 1 << 30)
        )
    return out.withColumns(cols).drop(rest, bare_host)


def strip_fragment(path: Column) -> Column:
    """Drop the first '#' and everything after it."""
    return F.substring_index(path, "#", 1)


def strip_query_and_fragment(path: Column) -> Column:
    """Cut a path at the first '?' or '#'."""
    return F.substring_index(F.substring_index(path, "#", 1), "?", 1)


def category(path: Column, rules) -> Column:
    """Label a page path by the first matching prefix rule."""
    expr = None
    for prefix, label in rules.category_rules:
        cond = path.startswith(prefix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(rules.default_category)
    return expr.otherwise(F.lit(rules.default_category))
