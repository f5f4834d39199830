"""Forecast of daily sessions per landing category."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens.config import DEFAULT_RULES, SiteRules
from sitelens.functions.urls import category
from sitelens.operators.sessions import SESSION_KEY, session_rows

SCHEMA = "category string, day date, forecast double, low double, high double, actual bigint"
WEEKS_AHEAD = 2
# Ways to forecast that are tried: weeks in the mean of past weekdays, and how
# much of the recent growth goes on.
SPANS = (1, 2, 4, 8)
GROWTH = (0.0, 0.5, 1.0)
TRIED_DAYS = 42
# Share of past errors that the range covers. The chosen way fits the past better
# than the days to come, so this is more than the four in five that it should hold.
RANGE = 0.9


def _landings(events: DataFrame, cut: str, last: str, rules: SiteRules) -> DataFrame:
    """Sessions per landing category and first day: `actual` as all events tell,
    `early` as events up to the shard `cut` told."""
    parts = session_rows(events, rules).groupBy(*SESSION_KEY, "event_date", "site_path").agg(F.min("event_timestamp").alias("ts"))

    def known_by(shard: str, name: str):
        known = F.col("event_date") <= shard
        return F.struct(
            F.min(F.when(known, F.struct("ts", "event_date")))["event_date"].alias("first_date"),
            F.min(F.when(known & F.col("site_path").isNotNull(), F.struct("ts", "site_path")))["site_path"].alias("landing_path"),
            F.lit(name).alias("series"),
        ).alias(name)

    sessions = parts.groupBy(*SESSION_KEY).agg(known_by(last, "actual"), known_by(cut, "early"))
    return sessions.select(F.inline(F.array("actual", "early"))).where("landing_path IS NOT NULL").groupBy(
        category(F.col("landing_path"), rules).alias("category"), F.to_date("first_date", "yyyyMMdd").alias("day")
    ).agg(*[F.count_if(F.col("series") == name).alias(name) for name in ("actual", "early")])


def traffic_forecast(events: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Expected sessions per landing category for the two weeks after the latest
    event day, with a range that should hold four values in five, and the same
    for the two weeks before as a test: those forecasts use only events up to
    the day before these weeks.

    A day is expected to be like the mean of the same weekdays before it, carried
    on by the growth between the last two fortnights. How many weeks that mean
    spans and how much of the growth counts is chosen per category by how well
    each choice would have forecast the last six known weeks; the range comes
    from the relative errors of the chosen one. Events are summed to one row per
    category and day first, so only that summary is put in order. Weekdays
    without a known value take the mean of all known days, or 0."""
    first, last = events.agg(F.min("event_date"), F.max("event_date")).first()
    if last is None:
        return events.sparkSession.createDataFrame([], SCHEMA)
    end = dt.datetime.strptime(last, "%Y%m%d").date()
    ahead = dt.timedelta(weeks=WEEKS_AHEAD)
    cut = end - ahead
    start = dt.datetime.strptime(first, "%Y%m%d").date()

    labels = sorted({label for _, label in rules.category_rules} | {rules.default_category})
    days = events.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, labels))).alias("category")).withColumn(
        "day", F.explode(F.sequence(F.lit(min(start, cut)), F.lit(end + ahead)))
    )
    counts = days.join(_landings(events, cut.strftime("%Y%m%d"), last, rules), ["category", "day"], "left")
    origins = [F.struct(F.lit(day).alias("origin"), F.coalesce(name, F.lit(0)).alias("n")) for day, name in ((cut, "early"), (end, "actual"))]
    series = counts.select("category", "day", F.when(F.col("day") <= end, F.coalesce("actual", F.lit(0))).alias("actual"), F.inline(F.array(*origins)))
    series = series.withColumn("known", F.when(F.col("day").between(F.lit(start), F.col("origin")), F.col("n")))

    weekdays = Window.partitionBy("origin", "category", F.weekday("day")).orderBy("day")
    in_order = Window.partitionBy("origin", "category").orderBy("day")

    def fortnight(last_day: int):
        return F.sum("known").over(in_order.rowsBetween(last_day - 13, last_day))

    guesses = []
    for weeks in range(1, WEEKS_AHEAD + 1):
        growth = F.coalesce((fortnight(-7 * weeks) + 1) / (fortnight(-7 * weeks - 14) + 1), F.lit(1.0))
        weekly = F.least(F.greatest(F.sqrt(growth), F.lit(0.5)), F.lit(2.0))
        for span in SPANS:
            mean = F.avg("known").over(weekdays.rowsBetween(1 - weeks - span, -weeks))
            guesses += [
                F.struct(F.lit(weeks).alias("weeks"), F.struct(F.lit(span).alias("span"), F.lit(part).alias("growth")).alias("way"),
                         (mean * F.pow(weekly, F.lit(part * (weeks + (span - 1) / 2)))).alias("guess"))
                for part in GROWTH
            ]
    usual = F.coalesce(F.avg("known").over(Window.partitionBy("origin", "category")), F.lit(0.0)).alias("usual")
    tried = series.select("origin", "category", "day", "actual", "known", usual, F.array(*guesses).alias("guesses")).select(
        "origin", "category", "day", "actual", "known", "usual", F.inline("guesses")
    )

    missed = F.col("known") - F.col("guess")
    relative = missed / F.greatest("guess", F.lit(1.0))
    errors = tried.where(missed.isNotNull() & (F.datediff("origin", "day") < TRIED_DAYS)).groupBy("origin", "category", "way").agg(
        F.sum(F.abs(missed)).alias("missed"), F.percentile(F.abs(relative), F.lit(RANGE)).alias("width")
    )
    best = errors.groupBy("origin", "category").agg(F.min(F.struct("missed", "way", "width")).alias("best"))
    ahead_days = F.datediff("day", "origin")
    wanted = tried.where(ahead_days.between(1, ahead.days) & (F.col("weeks") == F.ceil(ahead_days / 7)))
    first_way = F.struct(F.lit(SPANS[0]).alias("span"), F.lit(GROWTH[0]).alias("growth"))
    forecast = F.coalesce("guess", "usual")
    width = F.greatest(forecast, F.lit(1.0)) * F.coalesce("best.width", F.lit(1.0))
    return wanted.join(best, ["origin", "category"], "left").where(F.col("way") == F.coalesce("best.way", first_way)).select(
        "category", "day", forecast.alias("forecast"),
        F.greatest(F.lit(0.0), forecast - width).alias("low"), (forecast + width).alias("high"), "actual",
    )
