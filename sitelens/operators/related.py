"""Pages that visitors see together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens.config import DEFAULT_RULES, SiteRules
from sitelens.functions.urls import strip_query_and_fragment
from sitelens.operators.sessions import SESSION_KEY, session_rows

#: Pages of a session that are paired in one piece of work.
PAGES_AT_ONCE = 500


def _pairs(seen: DataFrame, pages_at_once: int) -> DataFrame:
    """`page` and `other` (the later of both) for each two pages of a session.

    The pages of a very long session are dealt into parts, and each two parts are
    paired under a key of their own, so that such a session is spread over many tasks."""
    parts = seen.groupBy(*SESSION_KEY).agg(F.ceil(F.count("*") / pages_at_once).cast("int").alias("parts"))
    dealt = seen.join(parts, SESSION_KEY).withColumn("part", F.pmod(F.xxhash64("page"), F.col("parts")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    first = dealt.select(*SESSION_KEY, "page", F.col("part").alias("i"), every.alias("j"))
    second = dealt.select(*SESSION_KEY, F.col("page").alias("other"), every.alias("i"), F.col("part").alias("j"))
    return first.join(second, [*SESSION_KEY, "i", "j"]).where("page < other").select("page", "other")


def _closeness(shared: Column, sessions: Column, other_sessions: Column) -> Column:
    return shared / (sessions + other_sessions - shared)


def also_viewed_pages(events: DataFrame, n: int = 10, rules: SiteRules = DEFAULT_RULES, pages_at_once: int = PAGES_AT_ONCE) -> DataFrame:
    """For each site page the `n` pages most similar to it by the sessions they share:
    those with both divided by those with either. Queries and fragments of URLs are cut."""
    rows = session_rows(events, rules).where(F.col("site_path").isNotNull())
    seen = rows.select(*SESSION_KEY, strip_query_and_fragment(F.col("site_path")).alias("page")).distinct()
    sessions = seen.groupBy("page").agg(F.count("*").alias("sessions"))
    shared = _pairs(seen, pages_at_once).groupBy("page", "other").agg(F.count("*").alias("shared_sessions"))
    both = (
        shared.join(sessions, "page")
        .join(sessions.select(F.col("page").alias("other"), F.col("sessions").alias("other_sessions")), "other")
        .withColumn("similarity", _closeness(F.col("shared_sessions"), F.col("sessions"), F.col("other_sessions")))
    )
    columns = ["shared_sessions", "similarity"]
    directed = both.select(F.col("page").alias("page_path"), F.col("other").alias("other_path"), *columns).union(
        both.select("other", "page", *columns)
    )
    order = Window.partitionBy("page_path").orderBy(F.desc("similarity"), F.desc("shared_sessions"), "other_path")
    return directed.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= n)
