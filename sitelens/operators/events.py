"""Event-level operators: flattening the nested export and profiling it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens.config import DEFAULT_RULES, SiteRules
from sitelens.functions import bags
from sitelens.functions.dates import local_date, shard_date, valid_shard_name
from sitelens.functions.urls import strip_fragment, with_url_parts
from sitelens.sources.store import materialize

#: Repeated hashes that `split_repeats` sends to all tasks at most (8 bytes each).
MOST_REPEATS = 5_000_000

FLAT_COLUMNS = [
    "date_ymd", "user_pseudo_id", "event_name", "host_name", "page_path",
    "user_first_touch_timestamp", "engagement_time_msec", "purchase_count",
]


def page_location(events: DataFrame, guarded: bool = True):
    """URL of each event's 'page_location' parameter (guarded: fail on repeats)."""
    fn = bags.single_lookup if guarded else bags.lookup
    return fn(F.col("event_params"), "page_location", "string_value")


def flatten_events(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One flat row per raw event, repeats included.

    date_ymd parses the shard name; host_name and page_path split the event's
    page URL; engagement_time_msec is the parameter's value on user_engagement
    events (NULL when absent) and 0 on every other event; purchase_count marks
    purchase events. An event carrying 'page_location' or
    'engagement_time_msec' twice fails the job, since either would make its
    figures ambiguous. `keep` passes extra raw columns through.
    """
    looked_up = events.select(
        shard_date(F.col("event_date")).alias("date_ymd"),
        "user_pseudo_id",
        "event_name",
        page_location(events).alias("__url"),
        bags.lookup(F.col("user_properties"), "first_touch_timestamp", "int_value")
        .alias("user_first_touch_timestamp"),
        # The guarded lookup runs on every event, so a repeat fails the job
        # even on events whose engagement is not counted.
        bags.single_lookup(F.col("event_params"), "engagement_time_msec", "int_value").alias("__ms"),
        *keep,
    )
    name = F.col("event_name")
    parts = with_url_parts(looked_up, "__url")
    return parts.select(
        "date_ymd", "user_pseudo_id", "event_name", "host_name", "page_path",
        "user_first_touch_timestamp",
        F.when(name == "user_engagement", F.col("__ms")).otherwise(F.lit(0).cast("long"))
        .alias("engagement_time_msec"),
        F.when(name == "purchase", 1).otherwise(0).cast("long").alias("purchase_count"),
        *keep,
    )


def on_site(flat: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Flat events whose host is exactly the site's host."""
    return flat.where(F.col("host_name") == F.lit(rules.host))


def split_repeats(events: DataFrame, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows that equal no other row in `columns` (default: all), and the rest, which
    holds every repeated row.

    Raw events are wide and few are repeated. So only a hash of each row is
    shuffled; hashes found more than once are stored and sent to all tasks, which
    pick their rows. Different rows may share a hash, so the rest must still be
    compared by these columns. If more than `MOST_REPEATS` hashes are repeated, the
    rest holds all rows."""
    hashed = events.withColumn("__hash", F.xxhash64(*(columns or events.columns)))
    repeated = materialize(hashed.groupBy("__hash").count().where(F.col("count") > 1).select("__hash"))
    if repeated.count() > MOST_REPEATS:
        return events.limit(0), events
    single, rest = (hashed.join(F.broadcast(repeated), "__hash", how) for how in ("left_anti", "left_semi"))
    return single.select(*events.columns), rest.select(*events.columns)


def dedupe_events(events: DataFrame) -> DataFrame:
    """Each distinct raw event row once, comparing every column (nested
    values element by element, NULL equal to NULL)."""
    single, rest = split_repeats(events)
    return single.unionByName(rest.dropDuplicates())


def event_counts(events: DataFrame, n: int = 10) -> DataFrame:
    """Most frequent event names per day and platform, top n per day."""
    counts = events.groupBy("event_date", "event_name", "platform").agg(
        F.count(F.lit(1)).alias("event_count")
    )
    w = Window.partitionBy("event_date").orderBy(
        F.desc("event_count"), F.asc_nulls_first("event_name"), F.asc_nulls_first("platform")
    )
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= n)
    )


def url_host_path(events: DataFrame, search: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Every distinct URL seen in events or search rows, split into host and
    path, with how often each source carries it."""
    ev = (
        events.select(page_location(events, guarded=False).alias("url"))
        .where(F.col("url").isNotNull())
        .groupBy("url").agg(F.count(F.lit(1)).alias("events"))
    )
    sr = (
        search.select("url").where(F.col("url").isNotNull())
        .groupBy("url").agg(F.count(F.lit(1)).alias("search_rows"))
    )
    both = with_url_parts(ev.join(sr, "url", "full"), "url")
    return both.select(
        "url",
        "host_name",
        "page_path",
        strip_fragment(F.col("page_path")).alias("page_path_no_fragment"),
        F.coalesce(F.col("host_name") == F.lit(rules.host), F.lit(False)).alias("on_site"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("search_rows", F.lit(0)).cast("long").alias("search_rows"),
    )


def param_key_profile(events: DataFrame) -> DataFrame:
    """How often each parameter key occurs, repeats within one event, and
    which typed value fields it uses.

    Each event's bag is summarised per distinct key with array functions
    (bags are short), so one aggregation by key follows without any shuffle
    keyed by event.
    """
    params = F.col("event_params")

    def per_key(k):
        same = F.filter(params, lambda e: e["key"].eqNullSafe(k))
        return F.struct(
            k.alias("param_key"),
            F.size(same).alias("n"),
            F.size(F.filter(same, lambda e: e["value"]["string_value"].isNotNull())).alias("s"),
            F.size(F.filter(same, lambda e: e["value"]["int_value"].isNotNull())).alias("i"),
            F.size(F.filter(same, lambda e: e["value"]["double_value"].isNotNull())).alias("d"),
        )

    keys = F.array_distinct(F.transform(params, lambda e: e["key"]))
    per_event = events.select(F.explode(F.transform(keys, per_key)).alias("k")).select("k.*")
    return per_event.groupBy("param_key").agg(
        F.count(F.lit(1)).alias("events_with_key"),
        F.count_if(F.col("n") > 1).alias("repeated_events"),
        F.sum("n").cast("long").alias("entries"),
        F.sum("s").cast("long").alias("string_entries"),
        F.sum("i").cast("long").alias("int_entries"),
        F.sum("d").cast("long").alias("double_entries"),
    )


def late_event_audit(events: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Rows per shard by how many days the shard lies after the event's own
    local date."""
    lag = F.datediff(
        shard_date(F.col("event_date")), local_date(F.col("event_timestamp"), rules.local_offset_us)
    )
    return events.groupBy("event_date", lag.cast("long").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_pseudo_id").alias("visitors"),
    )


VALIDATION_RULES = ("bad_date", "multi_key", "null_visitor", "no_location", "off_site", "late")


def mark_rule_breaks(events: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Add one boolean column per input rule the visitor and page jobs rely on."""
    params = F.col("event_params")
    located = with_url_parts(
        events.withColumn("__loc", bags.lookup(params, "page_location", "string_value")),
        "__loc", host="__host", path=None,
    )
    loc, host = F.col("__loc"), F.col("__host")
    valid = valid_shard_name(F.col("event_date"))
    event_day = local_date(F.col("event_timestamp"), rules.local_offset_us)
    return located.withColumns({
        "bad_date": ~valid,
        "null_visitor": F.col("user_pseudo_id").isNull(),
        "no_location": loc.isNull(),
        "multi_key": (bags.key_count(params, "page_location") > 1)
        | (bags.key_count(params, "engagement_time_msec") > 1),
        "off_site": loc.isNotNull() & F.coalesce(host != F.lit(rules.host), F.lit(True)),
        "late": F.coalesce(
            valid & (event_day < F.to_date(F.col("event_date"), "yyyyMMdd")), F.lit(False)
        ),
    }).drop("__loc", "__host")


def validate_events(events: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Per shard, rows breaking each input rule, plus exact repeats."""
    marked = mark_rule_breaks(events, rules)
    counts = marked.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(r)).alias(r) for r in VALIDATION_RULES],
    )
    # Exact repeats: rows minus distinct rows. Grouping all columns puts
    # identical rows together; the pre-aggregation keeps the shuffle small
    # when one row is repeated many times.
    _, rest = split_repeats(events)
    repeats = (
        rest.groupBy(*events.columns).count()
        .groupBy("event_date").agg(F.sum(F.col("count") - 1).alias("repeated"))
    )
    return (
        counts.join(repeats, "event_date", "left")
        .select(
            "event_date", "rows", "bad_date", "null_visitor", "no_location", "multi_key",
            "off_site",
            F.coalesce("repeated", F.lit(0)).alias("repeated"),
            "late",
        )
    )
