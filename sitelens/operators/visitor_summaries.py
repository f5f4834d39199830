"""Distinct visitors over any period and any pages, from small stored summaries.

Numbers of visitors don't add up: who comes on two days or sees two pages counts twice.
A summary (a HyperLogLog sketch) holds a day's visitors of a page in at most some
kilobytes. Summaries merge without counting anyone twice, so events are read once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.config import DEFAULT_RULES, SiteRules
from sitelens.functions.urls import category
from sitelens.operators.events import flatten_events, on_site

#: Base-2 logarithm of a summary's registers. 2^14 give a standard error of 0.8%;
#: small numbers are exact.
REGISTERS = 14
ALL_PAGES = "all"
SPANS = (1, 7, 28)
SUMMARIES = "date_ymd date, page_path string, visitors binary"


def page_visitors(events: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Summary of the visitors per day and site page; rows without a visitor don't count."""
    seen = on_site(flatten_events(events), rules).where(F.col("user_pseudo_id").isNotNull())
    return seen.groupBy("date_ymd", "page_path").agg(F.hll_sketch_agg("user_pseudo_id", REGISTERS).alias("visitors"))


def visitors_in(summaries: DataFrame, which: Column, *by: Column | str) -> DataFrame:
    """Estimated distinct `visitors` of the summaries that match, in all or by groups."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("visitors"))
    return summaries.where(which).groupBy(*by).agg(merged.alias("visitors"))


def rolling_active_visitors(summaries: DataFrame, rules: SiteRules = DEFAULT_RULES, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Estimated visitors per calendar day and page category, and of all pages, on
    that day or in the days that end with it: a column `visitors_<n>d` per span."""
    first, last = summaries.agg(F.min("date_ymd"), F.max("date_ymd")).first()
    labels = [*dict.fromkeys([label for _, label in rules.category_rules] + [rules.default_category]), ALL_PAGES]
    # Pages of a day are merged first; what is left is one row per day and category.
    of_pages = F.explode(F.array(category(F.col("page_path"), rules), F.lit(ALL_PAGES)))
    daily = summaries.select("date_ymd", of_pages.alias("category"), "visitors").groupBy("date_ymd", "category").agg(F.hll_union_agg("visitors").alias("visitors"))
    counted = daily.select("category", "visitors", F.posexplode(F.sequence("date_ymd", F.date_add("date_ymd", max(spans) - 1))).alias("age", "date_ymd"))
    spine = summaries.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("date_ymd"))
    spine = spine.select("date_ymd", F.explode(F.array(*map(F.lit, labels))).alias("category"))
    figures = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("visitors")))).alias(f"visitors_{n}d") for n in spans]
    found = counted.groupBy("date_ymd", "category").agg(*figures)
    zero = [F.coalesce(f"visitors_{n}d", F.lit(0)).cast("double").alias(f"visitors_{n}d") for n in spans]
    return spine.join(found, ["date_ymd", "category"], "left").select("date_ymd", "category", *zero)
