"""Input checks that stop a run or set rows aside before the table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.config import DEFAULT_RULES, SiteRules
from sitelens.operators.events import mark_rule_breaks, validate_events
from sitelens.sources import readers, schemas

# Rules whose rows cannot be processed at all and are set aside.
QUARANTINED_RULES = ("bad_date", "multi_key")


def validate_and_quarantine(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    rules: SiteRules = DEFAULT_RULES,
) -> DataFrame:
    """Count rule breaks per event shard and set unusable rows aside.

    Rows failing a quarantined rule are written, as stored plus the rule
    name, under `out_dir/quarantine/rule=<name>/` (a row failing both rules
    lands in both). The per-shard counts are written as the quality table
    `out_dir/event_quality` and returned as read back. The raw shards are
    read without the shard-name check, since bad names are what is counted.
    """
    events = readers.load_parquet(spark, readers.table_path(spark, source_dir, "web_events"), schemas.WEB_EVENTS)
    marked = mark_rule_breaks(events, rules)
    failing = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in QUARANTINED_RULES]))
    quarantine = (
        marked.where(F.size(failing) > 0)
        .select(*events.columns, F.explode(failing).alias("rule"))
    )
    quarantine.write.mode("overwrite").partitionBy("rule").parquet(f"{out_dir}/quarantine")
    validate_events(events, rules).write.mode("overwrite").parquet(f"{out_dir}/event_quality")
    return spark.read.parquet(f"{out_dir}/event_quality")
