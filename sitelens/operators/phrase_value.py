"""What search phrases bring: visits, bookings and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.config import DEFAULT_RULES, SiteRules
from sitelens.functions.dates import local_date, month_start
from sitelens.functions.text import normalize_query
from sitelens.functions.urls import strip_query_and_fragment
from sitelens.operators.pages import site_search_rows
from sitelens.operators.sessions import SESSION_KEY, session_figures
from sitelens.operators.traffic import transactions

VALUES = ("visits", "transactions", "revenue")


def organic_landings(events: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Visits from organic search with their bookings and revenue, summed per
    month and landing page."""
    visits = session_figures(events, rules, by_source=True).where(F.col("organic") & F.col("landing_path").isNotNull())
    bought = transactions(events).groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("transactions"), F.sum("revenue").alias("revenue"))
    return visits.join(bought, SESSION_KEY, "left").groupBy(
        month_start(local_date(F.col("start_us"), rules.local_offset_us)).alias("month_start"),
        strip_query_and_fragment(F.col("landing_path")).alias("page_path"),
    ).agg(
        F.count(F.lit(1)).alias("visits"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in VALUES[1:]],
    )


def search_phrase_value(events: DataFrame, search: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Clicks per month and search phrase, with the visits, bookings and revenue
    they probably brought: what organic visitors of a landing page did is shared
    among the phrases clicked for it, in proportion to clicks. Withheld phrases
    are one phrase NULL, which also gets what landed on pages without a click.

    Each page's values per click are worked out once, on one row per month and
    page; phrases then take them by a left join, whose large side (the phrases
    of a popular page) Spark can split over tasks."""
    clicked = site_search_rows(search, rules).where("clicks > 0").groupBy(
        month_start(F.col("data_date")).alias("month_start"),
        strip_query_and_fragment(F.col("page_path")).alias("page_path"),
        normalize_query(F.col("query")).alias("query"),
    ).agg(F.sum("clicks").alias("clicks"))
    pages = organic_landings(events, rules).join(
        clicked.groupBy("month_start", "page_path").agg(F.sum("clicks").alias("page_clicks")), ["month_start", "page_path"], "left"
    )
    share = F.col("clicks") / F.col("page_clicks")
    shared = clicked.join(pages.where("page_clicks IS NOT NULL"), ["month_start", "page_path"], "left").select(
        "month_start", "query", "clicks", *[(F.col(name) * share).alias(name) for name in VALUES]
    )
    rest = pages.where("page_clicks IS NULL").select(
        "month_start", F.lit(None).cast("string").alias("query"), F.lit(0).cast("long").alias("clicks"), *[F.col(name).cast("double") for name in VALUES]
    )
    return shared.unionByName(rest).groupBy("month_start", "query").agg(
        F.sum("clicks").alias("clicks"), *[F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in VALUES]
    )
