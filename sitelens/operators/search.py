"""Search-statistics jobs: top queries and markets, query-to-page analysis,
position effects and privacy-withheld traffic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens.config import DEFAULT_RULES, SiteRules
from sitelens.functions.dates import month_start, week_start
from sitelens.functions.rates import plain_ratio
from sitelens.functions.text import normalize_query
from sitelens.operators.ordering import global_row_number
from sitelens.operators.pages import site_search_rows

RISING_SCHEMA = "query string, impressions_now bigint, impressions_before bigint, increase bigint, rank bigint"


def _as_date(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def latest_day(search: DataFrame) -> dt.date | None:
    """The latest data_date of a search table (one scalar)."""
    return search.agg(F.max("data_date")).first()[0]


def top_queries(search: DataFrame, n: int = 10) -> DataFrame:
    """Top search queries per day and landing URL by impressions."""
    g = search.groupBy("data_date", "url", "query").agg(
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
    )
    w = Window.partitionBy("data_date").orderBy(
        F.desc("impressions"), F.asc_nulls_first("url"), F.asc_nulls_first("query")
    )
    return g.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= n)


def search_by_market(site_search: DataFrame, n: int = 10) -> DataFrame:
    """Property-level impressions and clicks per day, site, country and
    search type, largest markets first."""
    g = site_search.groupBy("data_date", "site_url", "country", "search_type").agg(
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
    )
    w = Window.partitionBy("data_date").orderBy(
        F.desc("impressions"), F.asc_nulls_first("site_url"), F.asc_nulls_first("country"),
        F.asc_nulls_first("search_type"),
    )
    return g.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= n)


def query_page_matrix(search: DataFrame, rules: SiteRules = DEFAULT_RULES, n: int = 5) -> DataFrame:
    """For each site page and month, the n queries bringing the most clicks
    with their share of the page's clicks."""
    rows = site_search_rows(search, rules).select(
        month_start(F.col("data_date")).alias("month_start"), "page_path",
        normalize_query(F.col("query")).alias("query"), "impressions", "clicks",
    )
    per_query = rows.groupBy("month_start", "page_path", "query").agg(
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
    )
    page_clicks = per_query.groupBy("month_start", "page_path").agg(F.sum("clicks").alias("page_clicks"))
    w = Window.partitionBy("month_start", "page_path").orderBy(
        F.desc("clicks"), F.desc("impressions"), F.asc("query")
    )
    top = (
        per_query.where(F.col("query").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= n)
    )
    return top.join(page_clicks, ["month_start", "page_path"]).select(
        "month_start", "page_path", "query", "impressions", "clicks",
        plain_ratio(F.col("clicks"), F.col("page_clicks")).alias("click_share"), "rank",
    )


def query_cannibalization(search: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Search phrases for which several site pages compete in one month,
    with the leading page and its share of the impressions."""
    rows = site_search_rows(search, rules).where(
        F.col("query").isNotNull() & (F.col("impressions") > 0)
    ).select(
        month_start(F.col("data_date")).alias("month_start"),
        normalize_query(F.col("query")).alias("query"), "page_path", "impressions",
    )
    per_page = rows.groupBy("month_start", "query", "page_path").agg(
        F.sum("impressions").cast("long").alias("imp")
    )
    out = per_page.groupBy("month_start", "query").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("imp").cast("long").alias("impressions"),
        F.min(F.struct((-F.col("imp")).alias("neg"), F.col("page_path").alias("p"), F.col("imp").alias("imp")))
        .alias("top"),
    ).where(F.col("pages") >= 2)
    return out.select(
        "month_start", "query", "pages", "impressions",
        F.col("top.p").alias("top_page"),
        (F.col("top.imp") / F.col("impressions")).alias("top_share"),
    )


def rising_queries(search: DataFrame, end_day: dt.date | str | None = None, n: int = 50) -> DataFrame:
    """Search phrases whose impressions grew most in the last four weeks
    against the four weeks before. `end_day` defaults to the latest day."""
    end = latest_day(search) if end_day is None else _as_date(end_day)
    if end is None:
        return search.sparkSession.createDataFrame([], RISING_SCHEMA)
    e = F.lit(end)
    # A literal day range lets Parquet statistics and partition folders prune
    # everything outside the eight weeks.
    rows = search.where(
        F.col("query").isNotNull()
        & F.col("data_date").between(F.lit(end - dt.timedelta(days=55)), e)
    )
    age = F.datediff(e, F.col("data_date"))
    windows = rows.select(
        normalize_query(F.col("query")).alias("query"),
        F.when((age >= 0) & (age <= 27), F.col("impressions")).alias("now"),
        F.when((age >= 28) & (age <= 55), F.col("impressions")).alias("before"),
    ).where(F.col("now").isNotNull() | F.col("before").isNotNull())
    g = windows.groupBy("query").agg(
        F.coalesce(F.sum("now"), F.lit(0)).cast("long").alias("impressions_now"),
        F.coalesce(F.sum("before"), F.lit(0)).cast("long").alias("impressions_before"),
    ).withColumn("increase", F.col("impressions_now") - F.col("impressions_before"))
    # Top n by a per-partition bounded sort, then ranks over those n rows.
    top = g.where(F.col("increase") > 0).orderBy(F.desc("increase"), F.asc("query")).limit(n)
    w = Window.orderBy(F.desc("increase"), F.asc("query"))
    return top.withColumn("rank", F.row_number().over(w).cast("long"))


def search_query_trend(search: DataFrame) -> DataFrame:
    """Weekly impressions and clicks per normalised search phrase beside those
    of the calendar week just before (NULL if the phrase has no row there)."""
    weekly = search.where(F.col("query").isNotNull()).groupBy(
        week_start(F.col("data_date")).alias("week_start"), normalize_query(F.col("query")).alias("query")
    ).agg(F.sum("impressions").cast("long").alias("impressions"), F.sum("clicks").cast("long").alias("clicks"))
    before = weekly.select(
        F.date_add("week_start", 7).alias("week_start"), "query",
        F.col("impressions").alias("prev_impressions"), F.col("clicks").alias("prev_clicks"),
    )
    return weekly.join(before, ["week_start", "query"], "left")


def ctr_by_position(search: DataFrame) -> DataFrame:
    """Click-through rate by whole result position, search type and device."""
    imp = F.col("impressions")
    rows = search.where(imp > 0).select(
        "search_type", "device",
        ((F.col("sum_position") - F.pmod(F.col("sum_position"), imp)) / imp + 1).cast("long").alias("position"),
        "impressions", "clicks",
    )
    out = rows.groupBy("search_type", "device", "position").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
    )
    return out.withColumn("ctr", F.col("clicks") / F.col("impressions"))


def device_country_mix(site_search: DataFrame) -> DataFrame:
    """Monthly property-level impressions and clicks by device and country,
    with each group's share of the month."""
    g = site_search.groupBy(month_start(F.col("data_date")).alias("month_start"), "device", "country").agg(
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
    )
    month = g.groupBy("month_start").agg(F.sum("impressions").alias("month_impressions"))
    return g.join(month, "month_start").select(
        "month_start", "device", "country", "impressions", "clicks",
        plain_ratio(F.col("impressions"), F.col("month_impressions")).alias("impression_share"),
    )


def anonymized_query_share(search: DataFrame, site_search: DataFrame) -> DataFrame:
    """Per day, URL-level traffic with withheld queries beside property-level
    totals."""
    anon = F.col("is_anonymized_query")
    u = search.groupBy(F.col("data_date").alias("day")).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.coalesce(F.sum(F.when(anon, F.col("impressions"))), F.lit(0)).alias("anon_impressions"),
        F.coalesce(F.sum(F.when(anon, F.col("clicks"))), F.lit(0)).alias("anon_clicks"),
    )
    s = site_search.groupBy(F.col("data_date").alias("day")).agg(
        F.sum("impressions").alias("site_impressions"), F.sum("clicks").alias("site_clicks"),
    )
    j = u.join(s, "day", "full")

    def z(c):
        return F.coalesce(c, F.lit(0)).cast("long")

    return j.select(
        "day", z("impressions").alias("impressions"), z("clicks").alias("clicks"),
        z("anon_impressions").alias("anon_impressions"), z("anon_clicks").alias("anon_clicks"),
        plain_ratio(z("anon_impressions"), z("impressions")).alias("anon_share"),
        z("site_impressions").alias("site_impressions"), z("site_clicks").alias("site_clicks"),
    )


def striking_distance_pages(
    search: DataFrame,
    rules: SiteRules = DEFAULT_RULES,
    end_day=None,
    window_days: int = 28,
    min_impressions: int = 100,
    band: tuple[float, float] = (8.0, 20.0),
) -> DataFrame:
    """Site pages ranking just below the first results page over the recent
    window, with many impressions, and their main query."""
    end = latest_day(search) if end_day is None else _as_date(end_day)
    if end is None:
        end = dt.date(1970, 1, 1)
    recent = site_search_rows(search, rules).where(
        F.col("data_date").between(F.lit(end - dt.timedelta(days=window_days - 1)), F.lit(end))
    )
    pages = recent.groupBy("page_path").agg(
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("sum_position").cast("long").alias("pos"),
    ).withColumn("avg_position", F.col("pos") / F.col("impressions") + 1)
    chosen = pages.where(
        (F.col("impressions") >= min_impressions)
        & (F.col("avg_position") >= band[0]) & (F.col("avg_position") <= band[1])
    )
    q = (
        recent.where(F.col("query").isNotNull())
        .groupBy("page_path", "query").agg(F.sum("impressions").alias("qi"))
        .groupBy("page_path").agg(F.min(F.struct((-F.col("qi")).alias("neg"), F.col("query").alias("q")))["q"].alias("top_query"))
    )
    out = chosen.join(q, "page_path", "left").select(
        "page_path", "impressions", "clicks", "avg_position", "top_query"
    )
    return global_row_number(out, [F.desc("impressions"), F.asc("page_path")], "rank")
