"""Stitching browser visitor keys into people through shared member logins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.operators.sessions import SESSION_KEY, session_rows
from sitelens.operators.traffic import transactions
from sitelens.sources.store import materialize, shared_dir


def user_stitching(events: DataFrame) -> DataFrame:
    """One row per visitor key with its person key: the smallest visitor key
    of its connected part in the graph linking visitor keys to the member
    ids seen on the same rows, however long the chain.

    Labels propagate in alternating half-steps over the distinct
    (visitor, member) links: each member takes the smallest label of its
    visitors, then each visitor the smallest label of its members, then each
    visitor the label of its label (pointer jumping, so a long chain needs
    about log2 of its length rounds rather than its length). The steps are
    grouped minimums, combined partially before the shuffle, so a member
    shared by many visitor keys does not overload a task. Each round's labels
    are checkpointed to cut the lineage, and rounds stop when no label
    changes.
    """
    spark = events.sparkSession
    shared_dir(spark)
    visitors = events.where(F.col("user_pseudo_id").isNotNull()).select(
        F.col("user_pseudo_id").alias("v")
    ).distinct()
    links = (
        events.where(F.col("user_pseudo_id").isNotNull() & F.col("user_id").isNotNull())
        .select(F.col("user_pseudo_id").alias("v"), F.col("user_id").alias("m"))
        .distinct()
        .checkpoint(eager=True)
    )
    # Every linked visitor starts labelled with itself.
    labels = links.select("v").distinct().withColumn("label", F.col("v")).checkpoint(eager=True)
    while True:
        member_labels = links.join(labels, "v").groupBy("m").agg(F.min("label").alias("label"))
        stepped = (
            links.join(member_labels, "m").groupBy("v").agg(F.min("label").alias("candidate"))
            .join(labels, "v")
            .select("v", F.least("candidate", "label").alias("label"), F.col("label").alias("old"))
        )
        # Pointer jumping: a label is itself a visitor of the same part, so a
        # visitor may take its label's label; long chains then shrink by
        # halves instead of one link per round.
        target = stepped.select(F.col("v").alias("lv"), F.col("label").alias("jump"))
        new_labels = (
            stepped.join(target, stepped["label"] == target["lv"], "left")
            .select("v", F.least("label", F.coalesce("jump", "label")).alias("label"), "old")
            .withColumn("changed", F.col("label") < F.col("old"))
            .checkpoint(eager=True)
        )
        changed = new_labels.where("changed").limit(1).count() > 0
        labels = new_labels.select("v", "label")
        if not changed:
            break
    parts = links.join(labels, "v").groupBy(F.col("label").alias("pk")).agg(
        F.count_distinct("v").alias("visitors"), F.count_distinct("m").alias("members")
    )
    out = visitors.join(labels, "v", "left").withColumn("person_key", F.coalesce("label", "v"))
    return out.join(parts, out["person_key"] == parts["pk"], "left").select(
        F.col("v").alias("user_pseudo_id"),
        "person_key",
        F.coalesce("visitors", F.lit(1)).cast("long").alias("visitors"),
        F.coalesce("members", F.lit(0)).cast("long").alias("members"),
    )


def person_value(events: DataFrame) -> DataFrame:
    """One row per person (see `user_stitching`): visitor keys, first, last and
    number of active days over all of them, recorded sessions, transactions and
    revenue. Each transaction counts for one person only; events without a
    visitor belong to nobody.

    Everything is summed per visitor before the person keys are joined, so a
    visitor with many events doesn't overload a task."""
    people = materialize(user_stitching(events).select("user_pseudo_id", "person_key", "visitors"))
    days = events.where(F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id", F.to_date("event_date", "yyyyMMdd").alias("day")).distinct()
    active = days.join(people, "user_pseudo_id").groupBy("person_key").agg(
        F.max("visitors").alias("visitors"), F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count_distinct("day").alias("active_days")
    )
    sessions = session_rows(events).select(*SESSION_KEY).distinct().groupBy("user_pseudo_id").agg(F.count("*").alias("sessions"))
    bought = transactions(events).groupBy("user_pseudo_id").agg(F.count("*").alias("transactions"), F.sum("revenue").alias("revenue"))
    sums = people.join(sessions, "user_pseudo_id", "left").join(bought, "user_pseudo_id", "left").groupBy("person_key").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("sessions", "transactions", "revenue")]
    )
    return active.join(sums, "person_key")
