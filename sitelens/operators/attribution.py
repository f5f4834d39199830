"""Credit for bookings, given to the channels that brought the buyer and to the
pages the buyer saw."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens.config import DEFAULT_RULES, SiteRules
from sitelens.functions.dates import MICROS_PER_DAY, month_start
from sitelens.functions.urls import strip_query_and_fragment
from sitelens.operators.events import flatten_events, on_site
from sitelens.operators.sessions import SESSION_KEY, session_rows
from sitelens.operators.traffic import transactions

MODELS = ("first", "last", "linear")


def session_channels(events: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Start and channel (source and medium of the earliest row; ties go to the
    smallest pair, NULL first) of every recorded session."""
    channel = [F.col(f"traffic_source.{name}").alias(name) for name in ("source", "medium")]
    parts = session_rows(events, rules).groupBy(*SESSION_KEY, *channel).agg(F.min("event_timestamp").alias("at"))
    return parts.groupBy(*SESSION_KEY).agg(F.min(F.struct("at", "source", "medium")).alias("first")).select(*SESSION_KEY, "first.*")


def _credit(model: str, channel: Column, count: Column, revenue: Column) -> Column:
    return F.struct(F.lit(model).alias("model"), channel["source"].alias("source"), channel["medium"].alias("medium"), count.alias("n"), revenue.alias("revenue"))


def channel_attribution(events: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Monthly bookings and revenue per channel under three models: all credit
    to the first session of the buyer's journey, all to the last, or equal parts
    to each. The journey is every session of the visitor that began no later
    than the purchase; without one, the credit has no channel.

    Sessions and purchases are not paired. Per visitor and month of purchase
    they are put in order of time once: running counts give each purchase the
    length of its journey, and sums from the end give each session its parts."""
    bought = transactions(events).select(
        "user_pseudo_id", month_start(F.to_date("event_date", "yyyyMMdd")).alias("month_start"), F.col("event_timestamp").alias("at"), "revenue"
    )
    months = bought.where("user_pseudo_id IS NOT NULL").groupBy("user_pseudo_id", "month_start").agg(F.max("at").alias("last_at"))
    sessions = session_channels(events, rules).join(months, "user_pseudo_id").where("at <= last_at").drop("last_at")
    line = sessions.withColumn("sale", F.lit(False)).unionByName(
        bought.where("user_pseudo_id IS NOT NULL").withColumn("sale", F.lit(True)), allowMissingColumns=True
    )

    visitor = Window.partitionBy("user_pseudo_id", "month_start")
    so_far = visitor.orderBy("at", "sale").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = visitor.orderBy(F.desc("at"), F.desc("sale")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    number = F.col("ga_session_id")
    line = line.withColumns({
        "sessions": F.count_if(~F.col("sale")).over(so_far),
        "earliest": F.min(F.when(~F.col("sale"), F.struct("at", number, "source", "medium"))).over(so_far),
        "latest": F.max(F.when(~F.col("sale"), F.struct("at", (-number).alias("order"), "source", "medium"))).over(so_far),
    })
    part = F.when(F.col("sale") & (F.col("sessions") > 0), 1 / F.col("sessions"))
    line = line.withColumns({"parts": F.sum(part).over(from_here), "part_revenue": F.sum(part * F.col("revenue")).over(from_here)})

    one, revenue = F.lit(1.0), F.col("revenue")
    nowhere = F.struct(F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("medium"))
    unknown = F.array(*[_credit(model, nowhere, one, revenue) for model in MODELS])
    whole = F.array(_credit("first", F.col("earliest"), one, revenue), _credit("last", F.col("latest"), one, revenue))
    shared = F.array(_credit("linear", F.struct("source", "medium"), F.col("parts"), F.col("part_revenue")))
    credits = line.where("sale OR parts IS NOT NULL").select(
        "month_start", F.inline(F.when(~F.col("sale"), shared).when(F.col("sessions") > 0, whole).otherwise(unknown))
    ).unionByName(bought.where("user_pseudo_id IS NULL").select("month_start", F.inline(unknown)))

    def total(column: str, model: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("model") == model, F.col(column))), F.lit(0.0))

    return credits.groupBy("month_start", "source", "medium").agg(
        *[total("n", model).cast("double" if model == "linear" else "long").alias(f"{model}_transactions") for model in MODELS],
        *[total("revenue", model).alias(f"{model}_revenue") for model in MODELS],
    )


def _page_reach(events: DataFrame, reach_us: int, rules: SiteRules) -> DataFrame:
    """Stretches of time (`opens` to `closes`) in which a purchase of the visitor
    follows a view of the page by at most `reach_us`. Views of one page are
    summed by blocks of that length, inside which no gap can occur; stretches of
    neighbouring blocks may overlap."""
    views = on_site(flatten_events(events.where(F.col("event_name") == "page_view"), keep=("event_timestamp",)), rules)
    at = F.col("event_timestamp")
    block = F.floor(at / F.lit(max(reach_us, 1)))
    return views.where("user_pseudo_id IS NOT NULL").groupBy(
        "user_pseudo_id", strip_query_and_fragment(F.col("page_path")).alias("page_path"), block.alias("block")
    ).agg(F.min(at).alias("opens"), (F.max(at) + reach_us).alias("closes")).drop("block")


def page_revenue_credit(events: DataFrame, rules: SiteRules = DEFAULT_RULES, days: int = 30) -> DataFrame:
    """Monthly bookings and revenue shared equally among the distinct pages that
    the buyer viewed in the `days` (of 24 hours) before the purchase. What has no
    visitor or no page goes to page NULL, so pages add up to the site's totals.

    Purchases and views are not paired. Per visitor and month of purchase, the
    starts and ends of each page's stretch of influence are put in order with
    the purchases: the number of open stretches is what a purchase is divided
    by, and a page's part is the running total at the end of its stretch less
    that at its start."""
    bought = transactions(events).select(
        "user_pseudo_id", month_start(F.to_date("event_date", "yyyyMMdd")).alias("month_start"), F.col("event_timestamp").alias("at"), "revenue"
    )
    sales = bought.where("user_pseudo_id IS NOT NULL")
    months = sales.groupBy("user_pseudo_id", "month_start").agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    near = _page_reach(events, days * MICROS_PER_DAY, rules).join(months, "user_pseudo_id").where("opens <= last_at AND closes >= first_at")

    key = ["user_pseudo_id", "month_start", "page_path"]
    page = Window.partitionBy(*key).orderBy("opens")
    apart = F.coalesce(F.col("opens") > F.max("closes").over(page.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    stretches = near.withColumn("apart", apart).withColumn("stretch", F.count_if("apart").over(page.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    stretches = stretches.groupBy(*key, "stretch").agg(F.min("opens").alias("opens"), F.max("closes").alias("closes"))

    # At equal times stretches open first and close last.
    marks = stretches.select(*key, "stretch", F.inline(F.array(
        F.struct(F.col("opens").alias("at"), F.lit(1).alias("step")), F.struct(F.col("closes").alias("at"), F.lit(-1).alias("step"))
    )))
    line = marks.unionByName(sales.withColumn("step", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy("user_pseudo_id", "month_start").orderBy("at", F.desc("step")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = line.withColumn("pages", F.sum("step").over(so_far))
    part = F.when((F.col("step") == 0) & (F.col("pages") > 0), 1 / F.col("pages"))
    totals = {"assists": F.count(part), "transactions": F.sum(part), "revenue": F.sum(part * F.col("revenue"))}
    line = line.withColumns({f"{name}_so_far": F.coalesce(total.over(so_far), F.lit(0)) for name, total in totals.items()})

    credited = line.where("step != 0").groupBy(*key, "stretch").agg(
        *[F.sum(-F.col("step") * F.col(f"{name}_so_far")).alias(name) for name in totals]
    ).where("assists > 0").select("month_start", "page_path", *totals)
    nowhere = line.where("step = 0 AND pages = 0").select("month_start", "revenue").unionByName(
        bought.where("user_pseudo_id IS NULL").select("month_start", "revenue")
    ).select("month_start", F.lit(None).cast("string").alias("page_path"), F.lit(1).cast("long").alias("assists"), F.lit(1.0).alias("transactions"), "revenue")
    return credited.unionByName(nowhere).groupBy("month_start", "page_path").agg(*[F.sum(name).alias(name) for name in totals])
