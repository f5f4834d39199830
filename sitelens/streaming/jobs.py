"""Streaming jobs that keep tables current as rows arrive.

Each job reads an export as a file stream with a declared schema, keeps its
progress and state in a checkpoint folder, and writes to storage in a way
that a replayed micro-batch cannot double count:

* `user_metrics_stream` keeps the daily visitor table: a stateful
  aggregation per day and visitor emits every revised row, and each
  micro-batch upserts them into the stored table, so a late event revises
  its day however late it comes.
* `hourly_counts_stream` counts events per local hour, closing an hour once
  event time has moved five days past it, and appends closed hours to an
  output folder; hours still open when the input ends are closed then.
* `event_dedup_stream` passes each distinct event once, comparing new events with
  those already passed for their days.
* `search_by_page_stream` keeps the search totals per day and site page. Its
  state and a side table hold one row per day, page and query, so no row grows
  with the number of queries.
* `abandoned_bookings_stream` finds visitors who opened the booking site but did
  not purchase by the end of the next day. A visitor's day is forgotten once it is
  decided.

The functions taking (spark, source_dir) run a job over everything
available, in a fresh folder under the shared work folder, and return what
it stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.config import DEFAULT_RULES, SiteRules
from sitelens.functions import bags
from sitelens.functions.dates import local_date, local_hour, shard_date
from sitelens.functions.rates import rate_or
from sitelens.operators.events import flatten_events, on_site, split_repeats
from sitelens.operators.pages import site_search_rows
from sitelens.operators.users import user_aggregates
from sitelens.sources import schemas, store
from sitelens.streaming.sources import read_stream

LATENESS = "5 days"

HOURLY_SCHEMA = T.StructType([
    T.StructField("local_date", T.DateType()),
    T.StructField("hour", T.LongType()),
    T.StructField("events", T.LongType()),
    T.StructField("visitors", T.LongType()),
    T.StructField("page_views", T.LongType()),
])

SEARCH_PAGE_SCHEMA = T.StructType([
    T.StructField("data_date", T.DateType()),
    T.StructField("page_path", T.StringType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("sum_position", T.LongType()),
    T.StructField("queries", T.LongType()),
    T.StructField("ctr_percent", T.DoubleType()),
    T.StructField("avg_position", T.DoubleType()),
])

ABANDONED_SCHEMA = T.StructType([
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("click_day", T.DateType()),
    T.StructField("first_click_us", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("last_link", T.StringType()),
])

SEARCH_QUERY_SCHEMA = T.StructType([
    *SEARCH_PAGE_SCHEMA.fields[:2],
    T.StructField("query", T.StringType()),
    *SEARCH_PAGE_SCHEMA.fields[2:5],
])


def _upsert_batch(table: str, schema: T.StructType, key: tuple[str, ...], partition_column: str):
    """A foreachBatch function upserting each micro-batch's revised rows. It
    returns the days it rewrote.

    The merged days of batch N are staged under a folder named after N, so
    a batch replayed after a failure applies the same rows again.
    """

    def apply(batch: DataFrame, batch_id: int) -> list:
        spark = batch.sparkSession
        rows = batch.select(*[f.name for f in schema.fields])
        stage = f"{table}/_staging/batch-{batch_id:010d}"
        delta = store.stage(rows, f"{stage}/delta")
        days = store.upsert_days(spark, table, schema, delta, key, f"{stage}/merged",
                                 partition_column=partition_column)
        store.remove_own_folder(spark, stage)
        return days

    return apply


def user_metrics_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    checkpoint: str,
    rules: SiteRules = DEFAULT_RULES,
    files_per_batch: int | None = None,
):
    """Start the visitor-table stream; returns the running query.

    The state holds one aggregation buffer per day and visitor, the same
    partial aggregates a batch rebuild combines, so the stored rows equal
    the batch table once all rows have arrived.
    """
    store.create_empty_table(spark, table, schemas.USER_TABLE)
    events = read_stream(spark, source_dir, "web_events", files_per_batch)
    agg = on_site(flatten_events(events), rules).groupBy("date_ymd", "user_pseudo_id").agg(*user_aggregates())
    return (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_batch(table, schemas.USER_TABLE, schemas.USER_KEY, "date_ymd"))
        .trigger(availableNow=True)
        .start()
    )


def _hourly_from(events: DataFrame, rules: SiteRules) -> DataFrame:
    """Per (hour window, visitor) counts, then per hour: visitors are the
    non-NULL visitor keys among the hour's groups."""
    timed = events.select(
        F.timestamp_micros("event_timestamp").alias("event_time"),
        "user_pseudo_id",
        (F.col("event_name") == "page_view").cast("long").alias("pv"),
    ).withWatermark("event_time", LATENESS)
    per_visitor = timed.groupBy(F.window("event_time", "1 hour").alias("w"), "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("pv").alias("pv")
    )
    return per_visitor.groupBy(F.window(F.window_time("w"), "1 hour").alias("h")).agg(
        F.sum("n").alias("events"), F.count("user_pseudo_id").alias("visitors"), F.sum("pv").alias("page_views"),
    )


def _hour_rows(hourly: DataFrame, rules: SiteRules) -> DataFrame:
    start = F.unix_micros(F.col("h.start"))
    return hourly.select(
        local_date(start, rules.local_offset_us).alias("local_date"),
        local_hour(start, rules.local_offset_us).alias("hour"),
        F.col("events").cast("long").alias("events"),
        F.col("visitors").cast("long").alias("visitors"),
        F.col("page_views").cast("long").alias("page_views"),
    )


def hourly_counts_stream(
    spark: SparkSession,
    source_dir: str,
    output: str,
    checkpoint: str,
    rules: SiteRules = DEFAULT_RULES,
    files_per_batch: int | None = None,
):
    """Start the hourly-count stream; each micro-batch's closed hours go to
    their own folder under `output`, named after the batch, so a replayed
    batch rewrites the same folder."""
    events = read_stream(spark, source_dir, "web_events", files_per_batch)
    hourly = _hour_rows(_hourly_from(events, rules), rules)

    def append_closed(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch-{batch_id:010d}")

    return (
        hourly.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append_closed)
        .trigger(availableNow=True)
        .start()
    )


def _closed_hours(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(HOURLY_SCHEMA).parquet(f"{output}/batch-*")


def read_hourly_output(spark: SparkSession, output: str) -> DataFrame:
    """Hours closed by the stream, and those counted at the last end of input
    that it has not closed since. Each hour appears once."""
    closed = _closed_hours(spark, output)
    if not store.is_complete(spark, f"{output}/open"):
        return closed
    still_open = spark.read.schema(HOURLY_SCHEMA).parquet(f"{output}/open")
    return closed.unionByName(still_open.join(closed, ["local_date", "hour"], "left_anti").select(*closed.columns))


def close_open_hours(spark: SparkSession, source_dir: str, output: str, rules: SiteRules = DEFAULT_RULES) -> None:
    """At the end of input, count the hours the stream has not closed yet.

    The stream closes hours in order as its watermark passes them, so these are
    the hours after the last one it closed. They are counted in batch and
    replace those of an earlier end of input.
    """
    from sitelens.operators.traffic import hourly_traffic
    from sitelens.sources.readers import read_events

    events = read_events(spark, source_dir)
    start = F.datediff("local_date", F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.col("hour")
    last = _closed_hours(spark, output).agg(F.max(start)).first()[0]
    if last is not None:
        events = events.where(F.col("event_timestamp") >= (last + 1) * 3_600_000_000 - rules.local_offset_us)
    rest = hourly_traffic(events, rules).select(*[f.name for f in HOURLY_SCHEMA.fields])
    rest.write.mode("overwrite").parquet(f"{output}/open")


def event_dedup_stream(
    spark: SparkSession,
    source_dir: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
):
    """Start the dedup stream: first copies go to `output`, one folder per event_date.

    What was passed before is known from `output` itself, of which a micro-batch
    reads its own days only, as repeats share their event_date. So nothing is held
    in memory between micro-batches, and a replayed one passes no row twice."""
    if not store.path_exists(spark, output):
        store.create_empty_table(spark, output, schemas.WEB_EVENTS, "event_date")
    return (
        read_stream(spark, source_dir, "web_events", files_per_batch).writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: _pass_new_events(batch, output))
        .trigger(availableNow=True)
        .start()
    )


def _pass_new_events(batch: DataFrame, output: str) -> None:
    """Append each distinct row of `batch` that `output` lacks."""
    columns = batch.columns
    days = [r[0] for r in batch.select("event_date").distinct().collect()]
    stored = store.read_table(batch.sparkSession, output, schemas.WEB_EVENTS).where(F.col("event_date").isin(days))
    rows = batch.withColumn("passed", F.lit(False)).unionByName(stored.withColumn("passed", F.lit(True)))
    single, rest = split_repeats(rows, columns)
    distinct = rest.groupBy(*columns).agg(F.max("passed").alias("passed"))
    new = single.unionByName(store.balanced_by(distinct, "event_date")).where(~F.col("passed"))
    store.write_wide_days(new.select(*columns), output, "event_date")


def _booking_days(events: DataFrame, settle_days: int) -> DataFrame:
    """Per visitor and day with booking clicks: the clicks, and the last purchase
    of that day or the next.

    A purchase counts for its own day and the one before. Every event carries its
    day into the watermark, so a day without clicks also moves time on. Repeated
    clicks are merged per time first; thus no state row grows with their number.
    """
    name, time = F.col("event_name"), F.col("event_timestamp")
    day = F.unix_date(shard_date(F.col("event_date")))
    links = F.transform(bags.entries(F.col("event_params"), "link_url"), lambda e: e["value"]["string_value"])
    rows = events.select(
        "user_pseudo_id", time,
        (name == "open_booking_site").alias("clicked"),
        (name == "purchase").alias("purchased"),
        F.when(name == "open_booking_site", F.array_min(links)).alias("link"),
        F.explode(F.when(name == "purchase", F.array(day, day - 1)).otherwise(F.array(day))).alias("day"),
    )
    timed = rows.withColumn("day", F.timestamp_seconds(F.col("day").cast("long") * 86_400))
    timed = timed.withWatermark("day", f"{settle_days} days")
    # The condition reads the day, or Spark would filter before it takes the watermark.
    counted = F.col("user_pseudo_id").isNotNull() & time.isNotNull() & (F.col("clicked") | F.col("purchased"))
    moments = timed.where(F.when(counted, F.col("day")).isNotNull()).groupBy(
        F.window("day", "1 day").alias("w"), "user_pseudo_id", "event_timestamp"
    ).agg(F.max("clicked").alias("clicked"), F.max("purchased").alias("purchased"), F.min("link").alias("link"))
    click = F.col("clicked")
    return moments.groupBy(F.window(F.window_time("w"), "1 day").alias("d"), "user_pseudo_id").agg(
        F.min(F.when(click, time)).alias("first_click_us"),
        F.count_if(click).alias("clicks"),
        F.max(F.when(click, F.struct(time, "link")))["link"].alias("last_link"),
        F.max(F.when(F.col("purchased"), time)).alias("last_purchase_us"),
    )


def abandoned_bookings_stream(
    spark: SparkSession,
    source_dir: str,
    output: str,
    checkpoint: str,
    settle_days: int = 0,
):
    """Start the stream of abandoned bookings: visitors who opened the booking site
    on a day and made no purchase after their first click until the end of the next
    day. Verdicts are appended to `output` through the exactly-once file sink and
    never withdrawn; purchases delivered after them change nothing.

    Everything that has been delivered is read at once, in day order, and a day is
    decided when the next day, or a later one, has been read. If deliveries bring
    a day in several parts, `settle_days` makes verdicts wait for further days.
    Rows without visitor or time are left out.
    """
    days = _booking_days(read_stream(spark, source_dir, "web_events"), settle_days)
    bought = F.coalesce(F.col("last_purchase_us") >= F.col("first_click_us"), F.lit(False))
    abandoned = days.where(F.col("first_click_us").isNotNull() & ~bought).select(
        "user_pseudo_id",
        F.date_from_unix_date((F.unix_seconds(F.col("d.start")) / 86_400).cast("int")).alias("click_day"),
        "first_click_us", "clicks", "last_link",
    )
    return (
        abandoned.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def search_by_page_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    checkpoint: str,
    rules: SiteRules = DEFAULT_RULES,
    files_per_batch: int | None = None,
):
    """Start the search-by-page stream. Revised sums per day, page and query are
    upserted into the folder `_queries` of `table`; page rows of the days they
    touch are then summed from there and upserted into `table`, one folder per
    data_date. A replayed micro-batch repeats both steps with the same rows."""
    queries = f"{table}/_queries"
    store.create_empty_table(spark, table, SEARCH_PAGE_SCHEMA, "data_date")
    store.create_empty_table(spark, queries, SEARCH_QUERY_SCHEMA, "data_date")
    keep_queries = _upsert_batch(queries, SEARCH_QUERY_SCHEMA, ("data_date", "page_path", "query"), "data_date")
    keep_pages = _upsert_batch(table, SEARCH_PAGE_SCHEMA, ("data_date", "page_path"), "data_date")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if days := keep_queries(batch, batch_id):
            stored = store.read_table(batch.sparkSession, queries, SEARCH_QUERY_SCHEMA)
            keep_pages(_page_totals(stored.where(F.col("data_date").isin(days))), batch_id)

    rows = site_search_rows(read_stream(spark, source_dir, "search_urls", files_per_batch), rules)
    return (
        rows.groupBy("data_date", "page_path", "query").agg(*_search_sums())
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )


def _search_sums() -> list[Column]:
    return [F.sum(c).cast("long").alias(c) for c in ("impressions", "clicks", "sum_position")]


def _page_totals(queries: DataFrame) -> DataFrame:
    """Page rows from one row per day, page and query; withheld queries (NULL)
    count in the sums only."""
    sums = queries.groupBy("data_date", "page_path").agg(*_search_sums(), F.count("query").alias("queries"))
    return sums.withColumns({
        "ctr_percent": rate_or(F.col("clicks"), F.col("impressions"), 4, 0.0),
        "avg_position": rate_or(F.col("sum_position"), F.col("impressions"), 2, None),
    })


# --------------------------------------------------------------------------
# Runs over everything available
# --------------------------------------------------------------------------

def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_user_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all events into a fresh visitor table and return it."""
    root = store.new_work_dir(spark, "stream-users")
    _run(user_metrics_stream(spark, source_dir, f"{root}/daily_user_metrics", f"{root}/_checkpoint"))
    return store.read_table(spark, f"{root}/daily_user_metrics", schemas.USER_TABLE)


def stream_hourly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all events into hourly counts and return the closed hours."""
    root = store.new_work_dir(spark, "stream-hourly")
    _run(hourly_counts_stream(spark, source_dir, f"{root}/hours", f"{root}/_checkpoint"))
    close_open_hours(spark, source_dir, f"{root}/hours")
    return read_hourly_output(spark, f"{root}/hours")


def stream_event_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all events through the dedup and return what was passed."""
    root = store.new_work_dir(spark, "stream-dedup")
    _run(event_dedup_stream(spark, source_dir, f"{root}/events", f"{root}/_checkpoint"))
    return store.read_table(spark, f"{root}/events", schemas.WEB_EVENTS)


def stream_search_by_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all search rows into the per-page totals and return them."""
    root = store.new_work_dir(spark, "stream-search")
    _run(search_by_page_stream(spark, source_dir, f"{root}/search_by_page", f"{root}/_checkpoint"))
    return store.read_table(spark, f"{root}/search_by_page", SEARCH_PAGE_SCHEMA)


def stream_abandoned_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all events and return the bookings found abandoned."""
    root = store.new_work_dir(spark, "stream-abandoned")
    _run(abandoned_bookings_stream(spark, source_dir, f"{root}/abandoned", f"{root}/_checkpoint"))
    return store.read_table(spark, f"{root}/abandoned", ABANDONED_SCHEMA)
