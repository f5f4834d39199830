"""Sudden changes in what is recorded, to notice lost or doubled tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens.functions.dates import shard_date

WEEK = 7
BREAK_SCORE, BREAK_RATIO = 25, 2


def tracking_breaks(events: DataFrame) -> DataFrame:
    """Days on which the level of an event on a device type changed most.

    A day's score compares the week that starts with it with the week before, so
    that weekdays cancel out; days with a better one within six days are left out.
    `is_break` marks large and clear changes. Events are counted per day first, so
    that each series is a list of at most as many numbers as there are days."""
    counts = events.groupBy("event_name", F.col("device.category").alias("device_category"), "event_date").agg(F.count("*").alias("n"))
    daily = counts.select("event_name", "device_category", shard_date(F.col("event_date")).alias("day"), "n")
    first, last = events.agg(F.min("event_date"), F.max("event_date")).first()
    series = daily.groupBy("event_name", "device_category").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("known"))
    days = F.sequence(F.to_date(F.lit(first), "yyyyMMdd"), F.to_date(F.lit(last), "yyyyMMdd"))
    filled = series.select("event_name", "device_category", "known", F.explode(days).alias("day"))
    n = F.coalesce(F.try_element_at("known", "day"), F.lit(0))
    by_day = Window.partitionBy("event_name", "device_category").orderBy("day")
    before, after = by_day.rowsBetween(-WEEK, -1), by_day.rowsBetween(0, WEEK - 1)
    weeks = filled.withColumn("n", n).select(
        "event_name", "device_category", "day",
        F.sum("n").over(before).alias("before"), F.sum("n").over(after).alias("after"),
        ((F.count("*").over(before) == WEEK) & (F.count("*").over(after) == WEEK)).alias("whole"),
    )
    change = F.col("after") - F.col("before")
    score = F.coalesce(F.try_divide(change * change, F.col("after") + F.col("before")), F.lit(0.0))
    scored = weeks.where("whole").withColumn("score", score.cast("double"))
    near = F.max("score").over(by_day.rowsBetween(1 - WEEK, WEEK - 1))
    earlier = F.coalesce(F.max("score").over(by_day.rowsBetween(1 - WEEK, -1)), F.lit(-1.0))
    best = scored.withColumns({"near": near, "earlier": earlier}).where("score > 0 AND score = near AND score > earlier")
    clear = F.greatest("before", "after") >= BREAK_RATIO * F.least("before", "after")
    return best.select("event_name", "device_category", "day", "before", "after", "score", ((F.col("score") >= BREAK_SCORE) & clear).alias("is_break"))
