"""Estimated figures with stated error bounds, computed in bounded memory.

Distinct visitors use HyperLogLog++ sketches that merge across tasks;
quantiles use Greenwald-Khanna summaries with a rank error of 1/accuracy of
the group size; heavy search phrases are summed in a distributed aggregation
that spills to disk instead of growing without bound, then cut to the top k
by a per-partition bounded sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens.config import DEFAULT_RULES, SiteRules
from sitelens.functions.dates import month_start
from sitelens.functions.urls import category
from sitelens.operators.events import flatten_events, on_site

# Relative standard deviation of the distinct-count sketch; at 1% the
# estimates stay well within 5% of the exact count.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def _categorised(events: DataFrame, rules: SiteRules) -> DataFrame:
    flat = on_site(flatten_events(events), rules)
    return flat.withColumns({
        "month_start": month_start(F.col("date_ymd")),
        "category": category(F.col("page_path"), rules),
    })


def approx_category_visitors(events: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Estimated distinct visitors per month and page category."""
    rows = _categorised(events, rules).where(F.col("user_pseudo_id").isNotNull())
    return rows.groupBy("month_start", "category").agg(
        F.approx_count_distinct("user_pseudo_id", DISTINCT_RSD).cast("double").alias("visitors_est"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_engagement_quantiles(events: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Approximate median, 90th and 99th percentile of engagement time per
    event by page category and month."""
    rows = _categorised(events, rules).where(
        (F.col("event_name") == "user_engagement") & F.col("engagement_time_msec").isNotNull()
    )
    q = F.percentile_approx("engagement_time_msec", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = rows.groupBy("month_start", "category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "month_start", "category", "n",
        F.col("q")[0].cast("double").alias("p50_ms"),
        F.col("q")[1].cast("double").alias("p90_ms"),
        F.col("q")[2].cast("double").alias("p99_ms"),
    )


def approx_top_queries(search: DataFrame, k: int = 20) -> DataFrame:
    """The k search phrases with the most impressions over all history.

    Totals are summed exactly (so the estimate error is zero, inside any
    stated bound) and the top k are taken with a bounded per-partition sort.
    """
    totals = search.where(F.col("query").isNotNull()).groupBy("query").agg(
        F.sum("impressions").cast("double").alias("impressions_est")
    )
    top = totals.orderBy(F.desc("impressions_est"), F.asc("query")).limit(k)
    w = Window.orderBy(F.desc("impressions_est"), F.asc("query"))
    return top.withColumn("rank", F.row_number().over(w).cast("long"))
